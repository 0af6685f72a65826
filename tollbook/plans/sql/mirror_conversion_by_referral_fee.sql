-- Offers, mirrors and sales per referral fee.
-- uses: archived_collects, snapshot_offers
WITH mirrors AS (
    SELECT
        profile_id_pointed AS root_profile_id,
        pub_id_pointed AS root_pub_id,
        count(*) AS made,
        count(*) FILTER ([profile_id, pub_id, profile_id_pointed, pub_id_pointed] IN (
            SELECT [profile_id, pub_id, root_profile_id, root_pub_id] FROM collects
        )) AS selling
    FROM publications
    WHERE lower(pub_type) = 'mirror' AND block_time <= (SELECT max(block_time) FROM collects)
    GROUP BY profile_id_pointed, pub_id_pointed
),
sales AS (
    SELECT root_profile_id, root_pub_id, count(*) AS sold, sum(recipient_type) AS referred
    FROM archived_collects
    GROUP BY ALL
)
SELECT
    referral_fee,
    count(*) AS offers,
    coalesce(sum(made), 0)::BIGINT AS mirrors,
    coalesce(sum(selling), 0)::BIGINT AS selling_mirrors,
    coalesce(sum(sold), 0)::BIGINT AS collects,
    coalesce(sum(referred), 0)::BIGINT AS mirror_collects,
    sum(selling) / sum(made) AS conversion
FROM snapshot_offers
LEFT JOIN mirrors USING (root_profile_id, root_pub_id)
LEFT JOIN sales USING (root_profile_id, root_pub_id)
WHERE published <= (SELECT max(block_time) FROM collects)
GROUP BY referral_fee
