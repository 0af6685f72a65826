-- Each buyer's runs of purchases with at most half an hour between them.
-- uses: archived_collects
WITH paused AS (
    SELECT *, block_time - lag(block_time) OVER visits AS pause
    FROM archived_collects
    WHERE collector IS NOT NULL
    WINDOW visits AS (PARTITION BY lower(collector) ORDER BY block_time)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER visits AS visit
    FROM paused
    WINDOW visits AS (PARTITION BY lower(collector) ORDER BY block_time)
)
SELECT
    lower(collector) AS collector,
    min(block_time) AS session_start,
    max(block_time) AS session_end,
    count(*) AS collects,
    count(DISTINCT transaction_hash) AS transactions,
    count(DISTINCT (root_profile_id, root_pub_id)) AS publications,
    count(*) >= 10 AND session_end - session_start <= 10 * count(*) AS burst
FROM numbered
GROUP BY lower(collector), visit
