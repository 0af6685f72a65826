-- Fees charged and due per rate change and currency.
-- uses: snapshot_rates
SELECT
    fee_row_id,
    currency,
    rate,
    count(*) AS sales,
    count(*) FILTER (pform_rate != rate) AS mispriced,
    sum(amount) AS gross,
    sum(plt_amount) AS charged,
    gross * rate / 10000 AS due
FROM stored_ledger
ASOF JOIN snapshot_rates ON [blk_num, idx] >= rate_from
WHERE idx IS NOT NULL AND blk_num != log_idx
GROUP BY fee_row_id, currency, rate
