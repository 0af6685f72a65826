-- Each collect with its publication, and how long it waited for it.
-- uses: live_collects
SELECT
    sale.seq,
    hash AS transaction_hash,
    root_profile_text AS root_profile_id,
    root_pub_text AS root_pub_id,
    fee_type,
    currency,
    raw_amount,
    if(root.seq > sale.seq, root.seq, sale.seq) AS released_seq,
    if(root.seq > sale.seq, (root.arrived_us - sale.arrived_us) // 1000, 0) AS wait_ms
FROM live_collects AS sale
JOIN valid_events AS root ON root.event_key = sale.root_key
WHERE sale.is_first AND root.is_first
