-- Bad cells of mapped data rows: a minus sign, or not a number.
WITH d AS (
    SELECT * FROM sheet_rows s
    WHERE NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
      AND EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
), c AS (
    SELECT source, id, unnest(['valeur1', 'valeur2', 'valeur3', 'valeur4', 'valeur5', 'valeur6']) AS "column",
           unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS value
    FROM d
)
SELECT source, id, "column", value,
       CASE WHEN contains(value, '-') THEN 'negative' ELSE 'not_numeric' END AS reason
FROM c
WHERE value IS NOT NULL AND (contains(value, '-') OR NOT regexp_matches(value, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$'))
