-- Every distinct non-NULL dictionary name split into key and category slot.
WITH names AS (SELECT DISTINCT name FROM hand_map WHERE name IS NOT NULL), cats AS (
    SELECT category, min(slot) AS slot FROM category_slots GROUP BY category
), split AS (
    SELECT m.*, c.slot,
           CASE WHEN c.slot IS NOT NULL THEN left(m.name, length(m.name) - length(c.category) - 1) ELSE m.name END AS key,
           CASE WHEN c.slot IS NOT NULL THEN 'packed' ELSE 'as_is' END AS kind,
           CASE WHEN c.slot IS NOT NULL THEN NULL WHEN NOT contains(m.name, '_') THEN 'no_underscore'
                ELSE 'unknown_category' END AS warning
    FROM names m LEFT JOIN cats c ON contains(m.name, '_') AND string_split(m.name, '_')[-1] = c.category
)
SELECT name, key, CAST(slot AS INTEGER) AS slot, kind, warning FROM split
