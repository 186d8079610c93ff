-- Each value of a packed stored cell in a row of its own, with its slot and category.
WITH lines AS (
    SELECT slot, category, row_number() OVER (ORDER BY slot, category) AS place, count(*) OVER () AS n FROM category_slots
), cells AS (
    SELECT source, id, unnest([1, 2, 3, 4, 5, 6]) AS measure,
           unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS cell
    FROM stored_rows
), packed AS (
    SELECT source, id, measure, string_split(cell, '_') AS parts
    FROM cells
    WHERE cell IS NOT NULL
      AND len(string_split(cell, '_')) = (SELECT count(*) FROM category_slots)
      AND len(list_filter(string_split(cell, '_'), lambda p: p <> '' AND NOT (
              regexp_full_match(p, '0|[1-9][0-9]{0,4}') AND coalesce(try_cast(p AS INTEGER), 99999) <= 32767))) = 0
)
SELECT p.source, p.id, p.measure, l.slot, l.category, CAST(p.parts[l.place] AS INTEGER) AS value
FROM packed p JOIN lines l ON p.parts[l.place] <> ''
