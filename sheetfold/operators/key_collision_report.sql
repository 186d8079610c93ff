-- Result keys that clash in a source: as-is name against packed key, or against an unmapped id.
WITH h AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n FROM sheet_rows WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
), cells AS (
    SELECT source, unnest(range(1, 7)) AS col, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS lab
    FROM h WHERE n = 1
), labelled AS (
    SELECT source, col,
           CASE WHEN starts_with(lab, 'RAI') THEN 'RAISE' WHEN starts_with(lab, 'CAL') THEN 'CALL'
                WHEN starts_with(lab, 'BET') THEN 'BET' ELSE lab END AS label
    FROM cells WHERE lab IS NOT NULL
), g AS (
    SELECT source, label, row_number() OVER (PARTITION BY source ORDER BY min(col)) AS position
    FROM labelled GROUP BY source, label
), nl AS (
    SELECT source, count(*) AS n_labels FROM g GROUP BY source
), pos AS (
    SELECT g.source, l.col, g.position FROM g JOIN labelled l ON g.source = l.source AND g.label = l.label
), d AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM sheet_rows
    WHERE NOT coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false) AND source IN (SELECT source FROM pos)
), dc AS (
    SELECT rid, source, unnest(range(1, 7)) AS col,
           unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS cell
    FROM d
), v AS (
    SELECT rid, source, col,
           CASE WHEN regexp_matches(cell, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$') THEN TRY_CAST(cell AS DECIMAL(28, 9)) END AS x
    FROM dc
), fm AS (
    SELECT v.rid, pos.position AS k, CASE WHEN count(*) = count(v.x) THEN CAST(sum(v.x) AS DECIMAL(28, 9)) END AS m
    FROM v JOIN pos ON v.source = pos.source AND v.col = pos.col
    GROUP BY v.rid, pos.position
), r AS (
    SELECT lower(id) AS rk,
           first(left(name, 255) ORDER BY lower(left(name, 255)), left(name, 255)) FILTER (WHERE name IS NOT NULL) AS name
    FROM hand_map GROUP BY lower(id)
), j AS MATERIALIZED (
    SELECT d.rid, d.source, r.name FROM d JOIN r ON lower(d.id) = r.rk WHERE r.name IS NOT NULL
), grp AS (
    SELECT source, lower(name) AS nk, min(name) AS name, count(*) AS n_rows FROM j GROUP BY source, lower(name)
), sums AS (
    SELECT j.source, lower(j.name) AS nk, fm.k, sum(fm.m) AS s, count(fm.m) AS c
    FROM j JOIN fm ON j.rid = fm.rid GROUP BY j.source, lower(j.name), fm.k
), exact AS (
    SELECT source, nk, k, c, CAST(s * 1000000000 AS HUGEINT) AS s9, CAST(c AS HUGEINT) * 1000000000 AS d9 FROM sums
), quot AS (
    SELECT source, nk, k, c, s9 // d9 AS q, s9 - (s9 // d9) * d9 AS rem, d9 FROM exact
), rounded AS (
    SELECT source, nk, k,
           CASE WHEN c = 0 THEN NULL WHEN 2 * rem > d9 THEN q + 1 WHEN 2 * rem < d9 THEN q ELSE q + q % 2 END AS rv
    FROM quot
), means AS (
    SELECT grp.source, grp.name, grp.n_rows, nl.n_labels,
           CAST(max(rv) FILTER (WHERE k = 1) AS BIGINT) AS r1, CAST(max(rv) FILTER (WHERE k = 2) AS BIGINT) AS r2,
           CAST(max(rv) FILTER (WHERE k = 3) AS BIGINT) AS r3, CAST(max(rv) FILTER (WHERE k = 4) AS BIGINT) AS r4,
           CAST(max(rv) FILTER (WHERE k = 5) AS BIGINT) AS r5, CAST(max(rv) FILTER (WHERE k = 6) AS BIGINT) AS r6
    FROM grp JOIN nl ON grp.source = nl.source
    LEFT JOIN rounded ON grp.source = rounded.source AND grp.nk = rounded.nk
    GROUP BY grp.source, grp.nk, grp.name, grp.n_rows, nl.n_labels
), cats AS (
    SELECT category, min(slot) AS slot FROM category_slots GROUP BY category
), split AS (
    SELECT m.*, c.slot,
           CASE WHEN c.slot IS NOT NULL THEN left(m.name, length(m.name) - length(c.category) - 1) ELSE m.name END AS key,
           CASE WHEN c.slot IS NOT NULL THEN 'packed' ELSE 'as_is' END AS kind,
           CASE WHEN c.slot IS NOT NULL THEN NULL WHEN NOT contains(m.name, '_') THEN 'no_underscore'
                ELSE 'unknown_category' END AS warning
    FROM means m LEFT JOIN cats c ON contains(m.name, '_') AND string_split(m.name, '_')[-1] = c.category
), unmapped AS (
    SELECT source, id FROM sheet_rows s
    WHERE NOT coalesce(lower(s.id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false)
      AND NOT EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
)
SELECT DISTINCT a.source, a.key, 'as_is_vs_packed' AS kind
FROM split a JOIN split p ON a.source = p.source AND a.key = p.key AND a.kind = 'as_is' AND p.kind = 'packed'
UNION
SELECT DISTINCT s.source, s.key, 'result_vs_unmapped' AS kind
FROM split s JOIN unmapped u ON s.source = u.source AND s.key = u.id
