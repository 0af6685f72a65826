-- The keys on which the stored and the recomputed ledger disagree.
-- uses: fee_ledger_backfill
WITH paired AS (
    SELECT
        pro_id,
        hash,
        log_idx,
        to_json(kept) AS old_row,
        to_json(fresh) AS new_row,
        1e-9 * fresh.amount AS slack,
        coalesce(kept.block_time, fresh.block_time) AS sold_at,
        kept.plt_amount AS stored_plt_amount,
        fresh.plt_amount AS recomputed_plt_amount
    FROM stored_ledger AS kept
    FULL JOIN fee_ledger_backfill AS fresh USING (pro_id, hash, log_idx)
),
cells AS (
    SELECT *, unnest(json_keys(old_row)) AS name
    FROM paired
    WHERE stored_plt_amount IS NOT NULL AND recomputed_plt_amount IS NOT NULL
),
changed AS (
    SELECT pro_id, hash, log_idx, string_agg(name, ',' ORDER BY name) AS differing
    FROM cells
    WHERE CASE WHEN name LIKE '%amount'
        THEN abs((old_row ->> name)::DOUBLE - (new_row ->> name)::DOUBLE) > slack
        ELSE (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
    END
    GROUP BY ALL
)
SELECT
    pro_id,
    hash,
    log_idx,
    CASE
        WHEN stored_plt_amount IS NULL THEN 'missing'
        WHEN recomputed_plt_amount IS NULL THEN 'extra'
        ELSE 'different'
    END AS status,
    differing,
    stored_plt_amount,
    recomputed_plt_amount
FROM paired
LEFT JOIN changed USING (pro_id, hash, log_idx)
WHERE differing IS NOT NULL OR (
    status != 'different'
    AND sold_at >= (SELECT min(block_time) FROM fee_ledger_backfill)
    AND sold_at <= (SELECT max(block_time) FROM stored_ledger)
)
