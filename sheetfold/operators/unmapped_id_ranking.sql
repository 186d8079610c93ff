-- The 100 unmapped data-row ids found in the most sources, then the most rows, then by id.
WITH u AS (
    SELECT lower(s.id) AS id_lower, count(DISTINCT s.source) AS n_sources, count(*) AS n_rows
    FROM sheet_rows s
    WHERE s.id IS NOT NULL
      AND NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
      AND NOT EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
    GROUP BY lower(s.id)
)
SELECT CAST(row_number() OVER (ORDER BY n_sources DESC, n_rows DESC, id_lower) AS INTEGER) AS rank,
       id_lower, n_sources, n_rows
FROM u ORDER BY rank LIMIT 100
