-- The ten best-selling roots of each month and currency.
-- uses: stored_sales
WITH ranked AS (
    SELECT
        month,
        currency,
        row_number() OVER (
            PARTITION BY month, currency
            ORDER BY printf('%.8e', sum(amount))::DOUBLE DESC, root_pro_id, root_pub_id
        )::INTEGER AS place,
        root_pro_id,
        root_pub_id,
        count(*) AS sales,
        count(DISTINCT buyer) AS collectors,
        sum(amount) AS gross
    FROM stored_sales
    GROUP BY month, currency, root_pro_id, root_pub_id
)
SELECT ranked.*, content_uri
FROM ranked
LEFT JOIN publications ON profile_id = root_pro_id AND pub_id = root_pub_id
WHERE place <= 10
