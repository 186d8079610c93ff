-- Dictionary rows whose id no sheet row has, ignoring case.
SELECT * FROM hand_map m WHERE NOT EXISTS (SELECT 1 FROM sheet_rows s WHERE lower(s.id) = lower(m.id))
