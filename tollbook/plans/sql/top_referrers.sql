-- The twenty best-earning referrers of each currency.
SELECT
    currency,
    row_number() OVER (
        PARTITION BY currency
        ORDER BY printf('%.8e', sum(mirr_amount))::DOUBLE DESC, count(*) DESC, lower(mirr_addr)
    )::INTEGER AS place,
    lower(mirr_addr) AS referrer,
    count(*) AS sales,
    count(DISTINCT root_pro_id) AS creators,
    sum(amount) AS referred_gross,
    sum(mirr_amount) AS earned,
    earned / nullif(sum(earned) OVER (PARTITION BY currency), 0) AS share
FROM stored_ledger
WHERE recipient_type = 1 AND mirr_addr IS NOT NULL
GROUP BY currency, lower(mirr_addr)
QUALIFY place <= 20
