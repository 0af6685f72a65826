-- The decoded terms of every paid publication event.
-- uses: all_envelopes
WITH words AS (
    SELECT
        source,
        record_id,
        fee_type,
        regexp_replace(lower(data ->> 'collectModuleReturnData'), '[[:space:]]', '', 'g')[3:]
            AS hex,
        length(hex) // [5, 6, 6, 7][fee_type] AS width,
        [hex[place * width + 1:(place + 1) * width] FOR place IN range(7)] AS cut,
        if(fee_type IN (2, 4), cut, list_prepend(NULL, cut)) AS word,
        [
            if(regexp_full_match(digits, '[0-9a-f]+'), '0' || ltrim(digits, '0'), NULL)
            FOR digits IN word
        ] AS number,
        [try_cast('0x' || digits AS BIGINT) FOR digits IN number] AS small_number,
        coalesce(width >= 40 AND length(number[2]) <= 65 AND small_number[5] >= 0, false) AS decodes
    FROM all_envelopes
    JOIN fee_modules ON (data ->> 'collectModule') = module_address
    WHERE event_type = 'publication'
),
decoded AS (
    SELECT
        source,
        record_id,
        list_reduce(
            [('0x' || digit)::INTEGER::BIGNUM FOR digit IN string_split(number[2], '')],
            lambda total, digit: list_sum(repeat([total], 16)) + digit
        )::VARCHAR AS raw_amount,
        '0x' || right(word[3], 40) AS currency,
        '0x' || right(word[4], 40) AS recipient,
        small_number[5] AS referral_fee,
        small_number[1] AS collect_limit,
        if(fee_type IN (3, 4), small_number[7], NULL) AS deadline
    FROM words
    WHERE decodes
)
SELECT source, record_id, fee_type, decodes, decoded.* EXCLUDE (source, record_id)
FROM words
LEFT JOIN decoded USING (source, record_id)
