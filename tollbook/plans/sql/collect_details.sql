-- The first arrival of each live collect.
-- uses: live_collects
SELECT * EXCLUDE (arrival, arrived_us, is_first, root_profile_text, root_pub_text, root_key)
FROM live_collects
WHERE is_first
