-- The rows that the ledger stream writes, with the seq of their collect.
-- uses: live_sales, admissions
SELECT * EXCLUDE (is_first, hindsight, priced)
FROM live_sales
WHERE priced AND NOT hindsight AND seq IN (SELECT seq FROM admissions)
