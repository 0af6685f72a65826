-- The stored sales whose settings are outdated, repriced.
-- uses: snapshot_offers, snapshot_decimals, snapshot_rates, snapshot_treasuries
WITH restated AS (
    SELECT
        sale.*,
        idx IS NOT NULL AND blk_num != log_idx AS placed,
        token.decimals >= 0 AND token.decimals != sale.decimals AND raw_amount IS NOT NULL
            AS rescale,
        if(rescale, token.decimals, sale.decimals) AS new_decimals,
        if(placed, coalesce(treasury, pform_addr), pform_addr) AS new_treasury,
        if(placed, coalesce(rate, pform_rate), pform_rate) AS new_rate,
        if(rescale, try_cast(raw_amount || 'e-' || token.decimals AS DOUBLE), amount) AS gross
    FROM stored_ledger AS sale
    LEFT JOIN snapshot_decimals AS token ON token.currency = sale.currency
    LEFT JOIN snapshot_offers AS root
        ON root.root_profile_id = sale.root_pro_id AND root.root_pub_id = sale.root_pub_id
    ASOF LEFT JOIN snapshot_rates ON [blk_num, idx] >= rate_from
    ASOF LEFT JOIN snapshot_treasuries ON [blk_num, idx] >= treasury_from
),
split AS (
    SELECT
        *,
        gross * new_rate / 10000 AS platform,
        if(recipient_type = 1, gross * referral_fee / 10000, 0) AS referrer
    FROM restated
    WHERE new_decimals != decimals
        OR new_rate != pform_rate
        OR new_treasury IS DISTINCT FROM pform_addr
)
SELECT
    pro_id,
    hash,
    log_idx,
    new_decimals AS decimals,
    new_treasury AS pform_addr,
    new_rate AS pform_rate,
    gross AS amount,
    platform AS plt_amount,
    referrer AS mirr_amount,
    gross - platform - referrer AS origin_amount,
    split.plt_amount AS old_plt_amount
FROM split
