-- Sales and their split, with subtotals.
-- uses: stored_sales
SELECT
    CASE grouping(month, fee_type) WHEN 0 THEN 'fee_type' WHEN 1 THEN 'month' ELSE 'currency'
    END AS level,
    currency,
    month,
    fee_type,
    count(*) AS sales,
    count(*) FILTER (recipient_type = 1) AS mirror_sales,
    count(DISTINCT buyer) AS collectors,
    sum(amount) AS gross,
    sum(plt_amount) AS platform,
    sum(mirr_amount) AS referrer,
    sum(origin_amount) AS author
FROM stored_sales
GROUP BY currency, ROLLUP (month, fee_type)
