-- Lifetime earnings per payee and currency.
-- uses: stored_shares
SELECT
    payee,
    currency,
    count(*) AS shares,
    sum(if(role = 'author', share, 0)) AS as_author,
    sum(if(role = 'referrer', share, 0)) AS as_referrer,
    sum(if(role = 'platform', share, 0)) AS as_platform,
    max(block_time) AS last_block_time
FROM stored_shares
GROUP BY ALL
