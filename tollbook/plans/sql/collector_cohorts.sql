-- The activity of each month's new buyers in every month since.
-- uses: stored_sales
WITH buyers AS (
    SELECT buyer, min(month) AS cohort, (SELECT max(month) FROM stored_sales) AS last_month
    FROM stored_sales
    WHERE buyer IS NOT NULL
    GROUP BY buyer
),
followed AS (
    SELECT *, unnest(range(date_diff('month', cohort, last_month) + 1))::INTEGER AS months_since
    FROM buyers
)
SELECT
    cohort,
    months_since,
    count(DISTINCT followed.buyer) AS cohort_size,
    count(DISTINCT sale.buyer) AS active,
    count(sale.buyer) AS sales,
    active / cohort_size AS retention
FROM followed
LEFT JOIN stored_sales AS sale
    ON sale.buyer = followed.buyer AND sale.month = cohort + to_months(months_since)
GROUP BY cohort, months_since
