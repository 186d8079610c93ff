-- Per output label over all planned sources: how many sources use it, and input columns feeding it.
WITH h AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM sheet_rows
    WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
), cells AS (
    SELECT source, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS lab FROM h WHERE n = 1
), labelled AS (
    SELECT source,
           CASE WHEN starts_with(lab, 'RAI') THEN 'RAISE' WHEN starts_with(lab, 'CAL') THEN 'CALL'
                WHEN starts_with(lab, 'BET') THEN 'BET' ELSE lab END AS label
    FROM cells WHERE lab IS NOT NULL
)
SELECT label, count(DISTINCT source) AS n_sources, count(*) AS n_columns FROM labelled GROUP BY label
