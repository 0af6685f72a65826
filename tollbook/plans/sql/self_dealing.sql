-- The wallets that pay or refer themselves.
-- uses: stored_sales
WITH marked AS (
    SELECT
        *,
        buyer = lower(origin_addr) AS is_author,
        recipient_type = 1 AND buyer = lower(mirr_addr) AS is_referrer
    FROM stored_sales
)
SELECT
    buyer AS wallet,
    currency,
    count(*) AS purchases,
    count(*) FILTER (is_author) AS self_paid,
    count(*) FILTER (is_referrer) AS self_referred,
    sum(amount) AS spent,
    sum(if(is_author, origin_amount, 0)) + sum(if(is_referrer, mirr_amount, 0)) AS returned
FROM marked
GROUP BY buyer, currency
HAVING self_paid + self_referred > 0
