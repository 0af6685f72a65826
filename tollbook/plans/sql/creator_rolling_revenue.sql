-- Daily revenue per creator and currency with trailing totals.
-- uses: stored_sales
WITH days AS (SELECT DISTINCT root_pro_id, currency, day FROM stored_sales)
SELECT
    root_pro_id,
    currency,
    days.day,
    count(*) FILTER (sale.day = days.day) AS sales,
    sum(amount) FILTER (sale.day = days.day) AS gross,
    sum(amount) FILTER (days.day - sale.day < 7) AS gross_7d,
    sum(amount) AS gross_30d,
    count(*) AS sales_30d
FROM days
JOIN stored_sales AS sale USING (root_pro_id, currency)
WHERE days.day - sale.day BETWEEN 0 AND 29
GROUP BY ALL
