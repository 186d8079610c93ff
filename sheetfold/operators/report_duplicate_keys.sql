-- Staged keys (source, id ignoring case) with a non-NULL id in two or more rows.
SELECT source, lower(id) AS id_lower, count(*) AS n FROM batch_rows WHERE id IS NOT NULL
GROUP BY source, lower(id) HAVING count(*) >= 2
