-- What each wallet spent and received per day, and so far.
-- uses: stored_shares
WITH journal AS (
    SELECT payee AS wallet, currency, day, 0 AS debit, share AS credit FROM stored_shares
    UNION ALL
    SELECT coalesce(buyer, 'unknown'), currency, day, amount, 0 FROM stored_sales
)
SELECT
    wallet,
    currency,
    day,
    count(*) AS entries,
    sum(debit) AS spent,
    sum(credit) AS received,
    sum(spent) OVER so_far AS total_spent,
    sum(received) OVER so_far AS total_received
FROM journal
GROUP BY wallet, currency, day
WINDOW so_far AS (PARTITION BY wallet, currency ORDER BY day)
