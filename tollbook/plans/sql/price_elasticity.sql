-- The line of first-week demand on price per currency, both in logarithms.
-- uses: archived_collects, snapshot_offers, snapshot_decimals
WITH points AS (
    SELECT
        currency,
        ln((raw_amount || 'e-' || decimals)::DOUBLE) AS x,
        ln(1 + count(*) FILTER (block_time >= published AND block_time < published + 604800)) AS y
    FROM snapshot_offers
    JOIN snapshot_decimals USING (currency)
    LEFT JOIN archived_collects USING (root_profile_id, root_pub_id)
    WHERE raw_amount != '0'
        AND decimals >= 0
        AND published + 604800 <= (SELECT max(block_time) FROM collects)
    GROUP BY root_profile_id, root_pub_id, currency, raw_amount, decimals
)
SELECT
    currency,
    count(*) AS offers,
    if(count(DISTINCT y) > 1, regr_slope(y, x), 0) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY currency
HAVING offers >= 5 AND count(DISTINCT x) > 1
