-- Measures per data row of each planned source: the sum of the columns of each output label.
WITH h AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM sheet_rows
    WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
), cells AS (
    SELECT source, unnest(range(1, 7)) AS col, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS lab
    FROM h WHERE n = 1
), labelled AS (
    SELECT source, col,
           CASE WHEN starts_with(lab, 'RAI') THEN 'RAISE' WHEN starts_with(lab, 'CAL') THEN 'CALL'
                WHEN starts_with(lab, 'BET') THEN 'BET' ELSE lab END AS label
    FROM cells WHERE lab IS NOT NULL
), g AS (
    SELECT source, label, row_number() OVER (PARTITION BY source ORDER BY min(col)) AS position
    FROM labelled GROUP BY source, label
), pos AS (
    SELECT g.source, l.col, g.position
    FROM g JOIN labelled l ON g.source = l.source AND g.label = l.label
), d AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, *
    FROM sheet_rows
    WHERE NOT coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
      AND source IN (SELECT source FROM pos)
), dc AS (
    SELECT rid, source, unnest(range(1, 7)) AS col,
           unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS cell
    FROM d
), v AS (
    SELECT rid, source, col,
           CASE WHEN regexp_matches(cell, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$')
                THEN TRY_CAST(cell AS DECIMAL(28, 9)) END AS x
    FROM dc
), m AS (
    SELECT v.rid, pos.position, CASE WHEN count(*) = count(v.x) THEN CAST(sum(v.x) AS DECIMAL(28, 9)) END AS m
    FROM v JOIN pos ON v.source = pos.source AND v.col = pos.col
    GROUP BY v.rid, pos.position
)
SELECT d.source, d.id,
       max(m.m) FILTER (WHERE m.position = 1) AS m1, max(m.m) FILTER (WHERE m.position = 2) AS m2,
       max(m.m) FILTER (WHERE m.position = 3) AS m3, max(m.m) FILTER (WHERE m.position = 4) AS m4,
       max(m.m) FILTER (WHERE m.position = 5) AS m5, max(m.m) FILTER (WHERE m.position = 6) AS m6
FROM d LEFT JOIN m ON d.rid = m.rid
GROUP BY d.rid, d.source, d.id
