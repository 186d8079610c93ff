-- Dictionary ids (ignoring case) found in two or more rows.
SELECT lower(id) AS id_lower, count(*) AS n_rows, count(DISTINCT name) AS n_names, bool_or(name IS NULL) AS has_null_name
FROM hand_map GROUP BY lower(id) HAVING count(*) >= 2
