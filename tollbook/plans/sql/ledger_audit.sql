-- The rules that each stored sale breaks.
WITH tested AS (
    SELECT
        pro_id,
        hash,
        log_idx,
        currency,
        amount,
        blk_num = log_idx AS block_is_log_index,
        idx IS NULL AS no_position,
        collector IS NULL AS no_collector,
        pform_addr IS NULL AND plt_amount != 0 AS no_treasury,
        mirr_addr IS NULL AND mirr_amount != 0 AS no_referrer,
        origin_amount < -1e-9 * abs(amount) AS negative_author_share,
        abs(plt_amount + mirr_amount + origin_amount - amount) > 1e-9 * abs(amount)
            AS shares_mismatch
    FROM stored_ledger
)
SELECT pro_id, hash, log_idx, finding, currency, amount
FROM tested
UNPIVOT (applies FOR finding IN (COLUMNS(* EXCLUDE (pro_id, hash, log_idx, currency, amount))))
WHERE applies
