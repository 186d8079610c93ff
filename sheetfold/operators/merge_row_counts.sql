-- Rows stored before, staged, keys added and rows after an insert-only merge.
WITH added AS (
    SELECT count(DISTINCT (source, lower(id))) AS n FROM batch_rows b
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_rows s WHERE s.source = b.source AND lower(s.id) = lower(b.id))
)
SELECT (SELECT count(*) FROM stored_rows) AS n_before, (SELECT count(*) FROM batch_rows) AS n_staged,
       (SELECT n FROM added) AS n_added, (SELECT count(*) FROM stored_rows) + (SELECT n FROM added) AS n_after
