-- The 25 sales of each currency and month whose keys hash lowest.
-- uses: stored_sales
SELECT
    pro_id, hash, log_idx, currency, month, amount,
    greatest(count(*) OVER (PARTITION BY currency, month) / 25, 1) AS weight
FROM stored_sales
QUALIFY row_number() OVER (
    PARTITION BY currency, month ORDER BY sha256(pro_id || ':' || hash || ':' || log_idx)
) <= 25
