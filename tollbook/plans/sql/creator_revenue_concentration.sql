-- How unequally each currency's revenue is spread.
WITH ranked AS (
    SELECT
        currency,
        sum(amount) AS revenue,
        row_number() OVER (PARTITION BY currency ORDER BY sum(amount)) AS i,
        count(*) OVER (PARTITION BY currency) AS n
    FROM stored_ledger
    GROUP BY currency, root_pro_id
    HAVING revenue > 0
)
SELECT
    currency,
    n AS creators,
    sum(revenue) AS gross,
    round(sum((2 * i - n - 1) * revenue) / (n * gross), 9) AS gini,
    sum(revenue) FILTER (i > n - ceil(n / 100)) / gross AS top_1pct_share,
    sum(revenue) FILTER (i > n - ceil(n / 10)) / gross AS top_10pct_share
FROM ranked
GROUP BY currency, n
