-- Earnings per month, payee, role and currency.
-- uses: stored_shares
SELECT
    month,
    payee,
    role,
    currency,
    count(*) AS shares,
    sum(share) AS earned,
    count(DISTINCT (root_pro_id, root_pub_id)) AS publications
FROM stored_shares
GROUP BY ALL
