-- Final running counts per source: rows, header rows, rows with a NULL id.
SELECT source, count(*) AS n_rows,
       count(*) FILTER (WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')) AS n_headers,
       count(*) FILTER (WHERE id IS NULL) AS n_null_ids
FROM sheet_rows GROUP BY source
