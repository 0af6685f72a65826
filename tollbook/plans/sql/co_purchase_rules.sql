-- Association rules from one or two creators to another.
-- uses: stored_sales
WITH bought AS (
    SELECT DISTINCT buyer, root_pro_id AS creator FROM stored_sales WHERE buyer IS NOT NULL
),
antecedents AS (
    SELECT
        a.buyer,
        if(a.creator = b.creator, [a.creator], [a.creator, b.creator]) AS given,
        count(*) OVER (PARTITION BY a.creator, b.creator) AS holders
    FROM bought AS a
    JOIN bought AS b ON a.buyer = b.buyer AND a.creator <= b.creator
),
consequents AS (
    SELECT *, count(*) OVER (PARTITION BY creator) / count(DISTINCT buyer) OVER () AS reach
    FROM bought
)
SELECT
    array_to_string(given, ',') AS antecedent,
    creator AS consequent,
    count(*) AS support,
    support / holders AS confidence,
    confidence / reach AS lift
FROM antecedents
JOIN consequents USING (buyer)
WHERE NOT list_contains(given, creator)
GROUP BY given, creator, holders, reach
HAVING support >= 10 AND confidence >= 0.5
