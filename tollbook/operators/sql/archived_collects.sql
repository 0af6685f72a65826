-- Each archived collect once, with its recipient type and referrer.
SELECT DISTINCT
    *,
    if(profile_id = root_profile_id AND pub_id = root_pub_id, 0, 1) AS recipient_type,
    if(recipient_type = 1, referral, NULL) AS mirr_addr
FROM collects
