-- Non-header rows whose id is in the repaired dictionary, with the new name.
WITH r AS (
    SELECT lower(id) AS k,
           first(left(name, 255) ORDER BY lower(left(name, 255)), left(name, 255)) FILTER (WHERE name IS NOT NULL) AS name
    FROM hand_map GROUP BY lower(id)
)
SELECT s.source, s.id, r.name
FROM sheet_rows s JOIN r ON lower(s.id) = r.k
WHERE r.name IS NOT NULL
  AND NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
