-- The ledger stream's remembered keys and waiting collects at the end of each day.
-- uses: live_collects, admissions
WITH held AS (
    SELECT
        make_timestamp(sale.arrived_us)::DATE AS arrived,
        if(root.is_first, make_timestamp(greatest(sale.arrived_us, root.arrived_us)), NULL)::DATE
            AS released
    FROM live_collects AS sale
    LEFT JOIN valid_events AS root ON root.is_first AND root.event_key = sale.root_key
    WHERE sale.seq IN (SELECT seq FROM admissions)
),
days AS (SELECT DISTINCT unnest([arrived, arrived + 7, released]) AS day FROM held)
SELECT
    day,
    count(*) FILTER (arrived = day) AS admitted_collects,
    count(*) FILTER (arrived + 7 > day) AS remembered_keys,
    count(*) FILTER (released IS NULL OR released > day) AS waiting_collects
FROM days
JOIN held ON arrived <= day
GROUP BY day
