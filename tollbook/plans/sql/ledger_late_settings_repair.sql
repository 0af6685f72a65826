-- The sales whose settings turned out other than those known when they were priced.
-- uses: live_sales
SELECT
    final.* EXCLUDE (is_first, hindsight, priced),
    if(early.priced, 'update', 'insert') AS action,
    early.decimals AS old_decimals,
    early.pform_addr AS old_pform_addr,
    early.pform_rate AS old_pform_rate
FROM live_sales AS final
JOIN live_sales AS early ON early.seq = final.seq AND NOT early.hindsight
WHERE final.hindsight AND final.is_first AND final.priced AND (
    early.decimals IS DISTINCT FROM final.decimals
    OR early.pform_addr IS DISTINCT FROM final.pform_addr
    OR early.pform_rate IS DISTINCT FROM final.pform_rate
)
