-- Sheet rows whose id the dictionary has, ignoring case.
SELECT * FROM sheet_rows s WHERE EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
