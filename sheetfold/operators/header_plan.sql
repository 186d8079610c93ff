-- Fold plan: per source with exactly one header row, one row per output label.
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
                WHEN starts_with(lab, 'BET') THEN 'BET' ELSE lab END AS label,
           starts_with(lab, 'RAI') OR starts_with(lab, 'CAL') OR starts_with(lab, 'BET') AS is_family
    FROM cells WHERE lab IS NOT NULL
), g AS (
    SELECT source, label, is_family, min(col) AS first_col, list_sort(list(col)) AS columns
    FROM labelled GROUP BY source, label, is_family
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY first_col) AS INTEGER) AS position,
       label, is_family, columns
FROM g
