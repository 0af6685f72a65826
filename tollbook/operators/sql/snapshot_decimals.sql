-- Each token's current decimals in the snapshot.
SELECT lower(currency) AS currency, first(decimals ORDER BY block_time DESC, row_id) AS decimals
FROM currencies
WHERE currency IS NOT NULL AND decimals IS NOT NULL
GROUP BY ALL
