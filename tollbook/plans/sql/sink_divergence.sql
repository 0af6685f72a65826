-- The keys whose first and last write differ.
-- uses: ledger_writes
WITH cells AS (
    SELECT pro_id, hash, log_idx, seq, cell.key AS name, coalesce(cell.value::VARCHAR, '') AS value
    FROM ledger_writes AS sale, json_each(to_json(sale)) AS cell
    WHERE cell.key != 'seq' AND cell.key NOT LIKE '%amount'
),
changed AS (
    SELECT
        pro_id, hash, log_idx, name, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS writes
    FROM cells
    GROUP BY ALL
    HAVING arg_min(value, seq) != arg_max(value, seq)
)
SELECT * EXCLUDE (name), string_agg(name, ',' ORDER BY name) AS differing FROM changed GROUP BY ALL
