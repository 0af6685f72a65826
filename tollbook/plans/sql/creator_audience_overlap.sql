-- The pairs of creators with three or more buyers in common.
-- uses: stored_sales
WITH audiences AS (
    SELECT root_pro_id AS creator, buyer, count(*) OVER (PARTITION BY root_pro_id) AS audience
    FROM stored_sales
    WHERE buyer IS NOT NULL
    GROUP BY root_pro_id, buyer
)
SELECT
    a.creator AS creator_a,
    b.creator AS creator_b,
    count(*) AS shared,
    a.audience AS audience_a,
    b.audience AS audience_b,
    shared / (audience_a + audience_b - shared) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.buyer = b.buyer AND a.creator < b.creator
GROUP BY creator_a, creator_b, audience_a, audience_b
HAVING shared >= 3
