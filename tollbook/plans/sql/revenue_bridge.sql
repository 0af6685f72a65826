-- Each currency's monthly change in revenue, by the movement of its buyers.
-- uses: stored_sales
WITH sides AS (
    SELECT currency, buyer, month, amount AS paid, NULL AS paid_before FROM stored_sales
    UNION ALL
    SELECT currency, buyer, (month + INTERVAL 1 MONTH)::DATE, NULL, amount FROM stored_sales
),
buyer_months AS (
    SELECT
        currency, buyer, month, sum(paid) AS paid, sum(paid_before) AS paid_before,
        month = min(month) OVER (PARTITION BY currency, buyer) AS is_first
    FROM sides
    WHERE month <= (SELECT max(month) FROM stored_sales)
    GROUP BY currency, buyer, month
)
SELECT
    currency,
    month,
    CASE
        WHEN buyer IS NULL THEN 'unknown'
        WHEN paid IS NULL THEN 'lapsed'
        WHEN paid_before IS NOT NULL THEN 'retained'
        ELSE if(is_first, 'new', 'returning')
    END AS movement,
    count(buyer) AS buyers,
    coalesce(sum(paid), 0) AS gross,
    coalesce(sum(paid_before), 0) AS previous_gross,
    gross - previous_gross AS change
FROM buyer_months
GROUP BY currency, month, movement
