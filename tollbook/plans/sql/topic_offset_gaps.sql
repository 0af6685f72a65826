-- The missing ranges of offsets.
SELECT
    partition_no,
    offset_no + 1 AS first_missing,
    lead(offset_no) OVER in_order - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    seq AS seq_before,
    lead(seq) OVER in_order AS seq_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing > 0
