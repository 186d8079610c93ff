-- Stored datasets that no inbox delivery names, with their stored rows.
SELECT s.source, count(*) AS n_stored_rows
FROM stored_rows s
WHERE NOT EXISTS (SELECT 1 FROM inbox_files i WHERE i.source = s.source)
GROUP BY s.source
