-- Every valid live collect that has a publication, priced twice: with the settings known when both
-- had arrived, and in hindsight with all settings.
-- uses: live_collects, setting_changes
WITH matched AS (
    SELECT
        sale.*,
        lower(root.data ->> 'type') AS pub_type,
        root.fee_type,
        root.raw_amount,
        root.currency,
        root.referral_fee,
        root.recipient AS origin_addr,
        greatest(sale.arrival, root.arrival) AS released,
        unnest([false, true]) AS hindsight
    FROM live_collects AS sale
    JOIN valid_events AS root ON root.is_first AND root.event_key = sale.root_key
),
looked_up AS (
    SELECT
        *,
        (
            SELECT decimals FROM setting_changes AS known
            WHERE token = currency AND (hindsight OR known.arrival < released)
            ORDER BY known.block_time DESC, known.arrival LIMIT 1
        ) AS decimals,
        (
            SELECT treasury FROM setting_changes AS known
            WHERE setting = 'treasury' AND (hindsight OR known.arrival < released)
                AND [from_block, from_index] <= [blk_num, idx]
            ORDER BY from_block DESC, from_index DESC, known.arrival LIMIT 1
        ) AS pform_addr,
        (
            SELECT rate FROM setting_changes AS known
            WHERE setting = 'treasury_fee' AND (hindsight OR known.arrival < released)
                AND [from_block, from_index] <= [blk_num, idx]
            ORDER BY from_block DESC, from_index DESC, known.arrival LIMIT 1
        ) AS pform_rate
    FROM matched
),
split AS (
    SELECT
        *,
        try_cast(raw_amount || 'e-' || decimals AS DOUBLE) AS amount,
        amount * pform_rate / 10000 AS plt_amount,
        if(recipient_type = 1, amount * referral_fee / 10000, 0) AS mirr_amount,
        amount - plt_amount - mirr_amount AS origin_amount
    FROM looked_up
)
SELECT
    collector, pub_type, pro_id, pub_id, root_pro_id, root_pub_id, fee_type, recipient_type,
    blk_num, hash, log_idx, idx, mirr_addr, block_time, amount, currency, referral_fee, origin_addr,
    decimals, pform_addr, pform_rate, plt_amount, mirr_amount, origin_amount,
    seq, is_first, hindsight, coalesce(decimals >= 0 AND pform_rate IS NOT NULL, false) AS priced
FROM split
