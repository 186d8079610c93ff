-- Stored and staged rows with origin and kept: existing rows win, then the smallest pk.
WITH b AS (
    SELECT *, row_number() OVER (PARTITION BY source, lower(id) ORDER BY pk) AS rn,
           EXISTS (SELECT 1 FROM stored_rows s WHERE s.source = batch_rows.source AND lower(s.id) = lower(batch_rows.id)) AS stored
    FROM batch_rows
)
SELECT 'stored' AS origin, CAST(NULL AS BIGINT) AS pk, source, id, valeur1, valeur2, valeur3, valeur4, valeur5, valeur6,
       true AS kept
FROM stored_rows
UNION ALL
SELECT 'batch', pk, source, id, valeur1, valeur2, valeur3, valeur4, valeur5, valeur6,
       id IS NOT NULL AND NOT stored AND rn = 1
FROM b
