-- Per source: rows, NULL ids, and rows with a non-NULL id beyond the distinct ids ignoring case.
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_keys,
       count(id) - count(DISTINCT lower(id)) AS n_duplicate_keys,
       count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT lower(id)) = 0 AS is_key
FROM sheet_rows GROUP BY source
