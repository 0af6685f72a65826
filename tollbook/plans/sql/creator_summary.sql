-- One profile row per creator.
-- uses: stored_sales
WITH output AS (
    SELECT profile_id, count(*) AS made, count(module_address) AS paid
    FROM publications
    LEFT JOIN fee_modules ON collect_module = module_address
    GROUP BY ALL
),
sold AS (
    SELECT
        *,
        root_pro_id AS profile_id,
        count(DISTINCT day) OVER (PARTITION BY root_pro_id, buyer) AS visits
    FROM stored_sales
)
SELECT
    profile_id,
    coalesce(made, 0) AS publications,
    coalesce(paid, 0) AS paid_publications,
    count(hash) AS sales,
    count(DISTINCT currency) AS currencies,
    count(DISTINCT buyer) AS buyers,
    count(DISTINCT buyer) FILTER (visits >= 2) AS repeat_buyers,
    min(block_time) AS first_sale,
    max(block_time) AS last_sale
FROM output
FULL JOIN sold USING (profile_id)
GROUP BY ALL
