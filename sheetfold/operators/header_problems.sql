-- Header faults per source: missing, several, all labels NULL, or a lone label used twice.
WITH s AS (
    SELECT source,
           count(*) FILTER (WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')) AS n
    FROM sheet_rows GROUP BY source
), one AS (
    SELECT r.* FROM sheet_rows r JOIN s ON r.source = s.source
    WHERE s.n = 1 AND lower(r.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
), cells AS (
    SELECT source, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS lab FROM one
), named AS (
    SELECT source, count(lab) AS n_named FROM cells GROUP BY source
), dup AS (
    SELECT DISTINCT source FROM cells
    WHERE lab IS NOT NULL AND NOT (starts_with(lab, 'RAI') OR starts_with(lab, 'CAL') OR starts_with(lab, 'BET'))
    GROUP BY source, lab HAVING count(*) >= 2
), f AS (
    SELECT s.source,
           CASE WHEN s.n = 0 THEN 'missing_header'
                WHEN s.n > 1 THEN 'multiple_headers'
                WHEN named.n_named = 0 THEN 'empty_header'
                WHEN dup.source IS NOT NULL THEN 'duplicate_label' END AS fault
    FROM s LEFT JOIN named ON s.source = named.source LEFT JOIN dup ON s.source = dup.source
)
SELECT source, fault FROM f WHERE fault IS NOT NULL
