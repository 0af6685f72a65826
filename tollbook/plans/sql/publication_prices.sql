-- Each offer's price in whole tokens.
-- uses: snapshot_offers, snapshot_decimals
SELECT
    root_profile_id AS profile_id,
    root_pub_id AS pub_id,
    currency,
    raw_amount,
    decimals,
    try_cast(raw_amount || 'e-' || decimals AS DOUBLE) AS price
FROM snapshot_offers
LEFT JOIN snapshot_decimals USING (currency)
