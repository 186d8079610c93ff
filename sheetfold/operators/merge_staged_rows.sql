-- Every stored row plus the first staged row of each key not yet stored.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, lower(id) ORDER BY pk) AS rn FROM batch_rows WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT source, id, valeur1, valeur2, valeur3, valeur4, valeur5, valeur6 FROM stored_rows
UNION ALL
SELECT source, id, valeur1, valeur2, valeur3, valeur4, valeur5, valeur6 FROM first f
WHERE NOT EXISTS (SELECT 1 FROM stored_rows s WHERE s.source = f.source AND lower(s.id) = lower(f.id))
