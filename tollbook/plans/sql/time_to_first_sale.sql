-- How many offers sold and how fast, per month and fee type.
-- uses: snapshot_offers
WITH waits AS (
    SELECT
        date_trunc('month', make_timestamp(published * 1000000))::DATE AS month,
        fee_type,
        min(block_time - published) FILTER (block_time >= published) AS wait
    FROM snapshot_offers
    LEFT JOIN collects USING (root_profile_id, root_pub_id)
    WHERE published <= (SELECT max(block_time) FROM collects)
    GROUP BY root_profile_id, root_pub_id, published, fee_type
)
SELECT
    month,
    fee_type,
    count(*) AS publications,
    count(wait) AS sold,
    count(*) FILTER (wait <= 86400) AS sold_in_a_day,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.5 * sold)::BIGINT] AS wait_p50,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.9 * sold)::BIGINT] AS wait_p90
FROM waits
GROUP BY month, fee_type
