-- Per source: rows, headers, distinct ids ignoring case, and kinds of data-row cells.
WITH f AS (SELECT *, coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false) AS is_header FROM sheet_rows),
c AS (SELECT source, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS value FROM f WHERE NOT is_header),
cells AS (
    SELECT source, count(*) FILTER (WHERE value IS NULL) AS n_null_cells,
           count(*) FILTER (WHERE regexp_matches(value, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$')) AS n_numeric_cells,
           count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$')) AS n_text_cells
    FROM c GROUP BY source
), rowsum AS (
    SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE is_header) AS n_headers, count(DISTINCT lower(id)) AS n_ids
    FROM f GROUP BY source
)
SELECT r.source, r.n_rows, r.n_headers, r.n_ids, coalesce(c.n_null_cells, 0) AS n_null_cells,
       coalesce(c.n_numeric_cells, 0) AS n_numeric_cells, coalesce(c.n_text_cells, 0) AS n_text_cells
FROM rowsum r LEFT JOIN cells c ON r.source = c.source
