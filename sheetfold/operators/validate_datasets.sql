-- One verdict per source: the first of null_key, duplicate_key, multiple_headers, negative, not_numeric.
WITH f AS (
    SELECT s.*, coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false) AS is_header,
           EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id)) AS mapped
    FROM sheet_rows s
), c AS (
    SELECT source, unnest([valeur1, valeur2, valeur3, valeur4, valeur5, valeur6]) AS value
    FROM f WHERE mapped AND NOT is_header
), bad AS (
    SELECT source, bool_or(contains(value, '-')) AS neg,
           bool_or(NOT regexp_matches(value, '^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$')) AS nonnum
    FROM c WHERE value IS NOT NULL GROUP BY source
), s AS (
    SELECT source, count(*) FILTER (WHERE id IS NULL) AS n_null, count(id) - count(DISTINCT lower(id)) AS n_dup,
           count(*) FILTER (WHERE is_header) AS n_headers
    FROM f GROUP BY source
), r AS (
    SELECT s.source,
           CASE WHEN s.n_null > 0 THEN 'null_key' WHEN s.n_dup > 0 THEN 'duplicate_key'
                WHEN s.n_headers > 1 THEN 'multiple_headers' WHEN coalesce(bad.neg, false) THEN 'negative'
                WHEN coalesce(bad.nonnum, false) THEN 'not_numeric' END AS reason
    FROM s LEFT JOIN bad ON s.source = bad.source
)
SELECT source, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
