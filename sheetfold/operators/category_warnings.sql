-- Distinct (source, name) pairs of re-keyed data rows whose name cannot be packed.
WITH r AS (
    SELECT lower(id) AS rk,
           first(left(name, 255) ORDER BY lower(left(name, 255)), left(name, 255)) FILTER (WHERE name IS NOT NULL) AS name
    FROM hand_map GROUP BY lower(id)
), pairs AS (
    SELECT DISTINCT s.source, r.name FROM sheet_rows s JOIN r ON lower(s.id) = r.rk
    WHERE r.name IS NOT NULL AND NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
), cats AS (
    SELECT category, min(slot) AS slot FROM category_slots GROUP BY category
), split AS (
    SELECT m.*, c.slot,
           CASE WHEN c.slot IS NOT NULL THEN left(m.name, length(m.name) - length(c.category) - 1) ELSE m.name END AS key,
           CASE WHEN c.slot IS NOT NULL THEN 'packed' ELSE 'as_is' END AS kind,
           CASE WHEN c.slot IS NOT NULL THEN NULL WHEN NOT contains(m.name, '_') THEN 'no_underscore'
                ELSE 'unknown_category' END AS warning
    FROM pairs m LEFT JOIN cats c ON contains(m.name, '_') AND string_split(m.name, '_')[-1] = c.category
)
SELECT source, name, warning FROM split WHERE kind = 'as_is'
