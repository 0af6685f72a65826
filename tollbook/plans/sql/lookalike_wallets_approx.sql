-- The pairs of wallets whose sets of five or more roots are at least 60% alike.
-- uses: stored_sales
WITH baskets AS (
    SELECT buyer, root_pro_id, root_pub_id, count(*) OVER (PARTITION BY buyer) AS size
    FROM stored_sales
    GROUP BY buyer, root_pro_id, root_pub_id
    QUALIFY size >= 5
)
SELECT
    a.buyer AS wallet_a,
    b.buyer AS wallet_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM baskets AS a
JOIN baskets AS b USING (root_pro_id, root_pub_id)
WHERE a.buyer < b.buyer
GROUP BY a.buyer, b.buyer, a.size, b.size
HAVING similarity >= 0.6
