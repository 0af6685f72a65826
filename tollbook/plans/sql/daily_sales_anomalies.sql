-- The days whose sales are far from those of the 28 days before.
-- uses: stored_sales
WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM stored_sales
),
daily AS (
    SELECT currency, days.day, count(*) FILTER (sale.day = days.day) AS sales
    FROM days, stored_sales AS sale
    GROUP BY ALL
)
SELECT
    *,
    median(sales::DOUBLE) OVER earlier AS usual,
    mad(sales::DOUBLE) OVER earlier AS spread,
    (sales - usual) / greatest(spread, 1) AS score
FROM daily
WINDOW earlier AS (PARTITION BY currency ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 28 AND abs(score) >= 3
