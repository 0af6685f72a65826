-- The roots with at least half a percent of the valid collect messages.
-- uses: live_collects
SELECT
    root_profile_text AS root_profile_id,
    root_pub_text AS root_pub_id,
    count(*) AS messages,
    (sum(count(*)) OVER ())::BIGINT AS total
FROM live_collects
GROUP BY root_profile_text, root_pub_text
QUALIFY messages >= 0.005 * total
