-- Every sheet row with is_header: the id is a header id, ignoring case.
SELECT *, coalesce(lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand'), false) AS is_header
FROM sheet_rows
