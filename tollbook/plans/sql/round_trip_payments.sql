-- The payments that were answered in the other direction within a week.
WITH payments AS (
    SELECT lower(collector) AS payer, lower(origin_addr) AS payee, block_time
    FROM stored_ledger
    WHERE payer != payee
),
answered AS (
    SELECT *, (
        SELECT min(back.block_time) - paid.block_time
        FROM payments AS back
        WHERE back.payer = paid.payee AND back.payee = paid.payer
            AND back.block_time - paid.block_time BETWEEN 0 AND 604800
    ) AS delay
    FROM payments AS paid
)
SELECT payer, payee, count(*) AS payments, count(delay) AS returned, min(delay) AS fastest_seconds
FROM answered
GROUP BY payer, payee
HAVING returned > 0
