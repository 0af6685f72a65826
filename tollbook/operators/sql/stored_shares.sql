-- The shares of the stored sales.
-- uses: stored_sales
WITH shares AS (
    SELECT *, 'platform' AS role, pform_addr AS address, plt_amount AS share FROM stored_sales
    UNION ALL
    SELECT *, 'author', origin_addr, origin_amount FROM stored_sales
    UNION ALL
    SELECT *, 'referrer', mirr_addr, mirr_amount FROM stored_sales WHERE recipient_type = 1
)
SELECT *, coalesce(lower(address), 'unknown') AS payee FROM shares
