-- Result header per source: the header id, then the output labels in order.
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
    SELECT source, label, min(col) AS first_col FROM labelled GROUP BY source, label
), l AS (
    SELECT source, list(label ORDER BY first_col) AS labels FROM g GROUP BY source
)
SELECT h.source, h.id, l.labels[1] AS valeur1, l.labels[2] AS valeur2, l.labels[3] AS valeur3,
       l.labels[4] AS valeur4, l.labels[5] AS valeur5, l.labels[6] AS valeur6
FROM h JOIN l ON h.source = l.source
WHERE h.n = 1
