-- Publications by month, type and fee type.
-- uses: decode_fee_terms
WITH counts AS (
    SELECT
        date_trunc('month', make_timestamp(block_time * 1000000))::DATE AS month,
        coalesce(lower(pub_type), 'unknown') AS pub_type,
        coalesce(fee_type, 0) AS fee_type,
        count(*) AS publications,
        count(DISTINCT profile_id) AS creators,
        count(*) FILTER (NOT decodes) AS undecodable
    FROM publications
    LEFT JOIN decode_fee_terms USING (profile_id, pub_id)
    GROUP BY ALL
)
SELECT *, publications / sum(publications) OVER (PARTITION BY month) AS month_share FROM counts
