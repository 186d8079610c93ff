-- Mapped data rows with a NULL cell in a family column of a source with exactly one header.
WITH h AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM sheet_rows
    WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
), cells AS (
    SELECT source, unnest(range(1, 7)) AS col, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS lab
    FROM h WHERE n = 1
), fam AS (
    SELECT source, col FROM cells
    WHERE starts_with(lab, 'RAI') OR starts_with(lab, 'CAL') OR starts_with(lab, 'BET')
), d AS (
    SELECT * FROM sheet_rows s
    WHERE NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
      AND EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
), dc AS (
    SELECT source, id, unnest(range(1, 7)) AS col,
           unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS cell
    FROM d
)
SELECT dc.source, dc.id, 'valeur' || CAST(dc.col AS VARCHAR) AS "column"
FROM dc JOIN fam ON dc.source = fam.source AND dc.col = fam.col
WHERE dc.cell IS NULL
