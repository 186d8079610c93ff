-- Per source: data rows, mapped and unmapped ones, and the mapped share.
WITH d AS (
    SELECT source,
           NOT coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false) AS is_data,
           EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id)) AS mapped
    FROM sheet_rows s
)
SELECT source, count(*) FILTER (WHERE is_data) AS n_data,
       count(*) FILTER (WHERE is_data AND mapped) AS n_mapped,
       count(*) FILTER (WHERE is_data AND NOT mapped) AS n_unmapped,
       CASE WHEN count(*) FILTER (WHERE is_data) > 0
            THEN CAST(count(*) FILTER (WHERE is_data AND mapped) AS DOUBLE) / count(*) FILTER (WHERE is_data) END AS share_mapped
FROM d GROUP BY source
