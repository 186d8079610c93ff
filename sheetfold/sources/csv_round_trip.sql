-- The sheets after a delimited-text round trip: empty strings come back NULL.
SELECT nullif(source, '') AS source, nullif(id, '') AS id, nullif(valeur1, '') AS valeur1, nullif(valeur2, '') AS valeur2,
       nullif(valeur3, '') AS valeur3, nullif(valeur4, '') AS valeur4, nullif(valeur5, '') AS valeur5,
       nullif(valeur6, '') AS valeur6
FROM sheet_rows
