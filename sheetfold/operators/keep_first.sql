-- The staged row with the smallest pk per key; NULL ids dropped.
SELECT pk, source, id, valeur1, valeur2, valeur3, valeur4, valeur5, valeur6, staged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY source, lower(id) ORDER BY pk) AS rn FROM batch_rows WHERE id IS NOT NULL
) WHERE rn = 1
