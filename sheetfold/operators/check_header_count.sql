-- Header rows per source over all header ids.
SELECT source, count(*) FILTER (WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')) AS n_headers, count(*) FILTER (WHERE lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')) > 1 AS too_many
FROM sheet_rows GROUP BY source
