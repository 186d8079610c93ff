-- Distinct staged keys already in the stored table.
SELECT DISTINCT b.source, lower(b.id) AS id_lower FROM batch_rows b
WHERE b.id IS NOT NULL AND EXISTS (SELECT 1 FROM stored_rows s WHERE s.source = b.source AND lower(s.id) = lower(b.id))
