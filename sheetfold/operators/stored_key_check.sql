-- Per source of the stored table: rows beyond distinct keys (id ignoring case).
SELECT source, count(*) AS n_rows, count(*) - count(DISTINCT coalesce(lower(id), '')) AS n_duplicate_keys,
       count(*) = count(DISTINCT coalesce(lower(id), '')) AS is_key
FROM stored_rows GROUP BY source
