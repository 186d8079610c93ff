-- Sheet rows whose id the dictionary lacks, ignoring case; NULL ids included.
SELECT * FROM sheet_rows s WHERE NOT EXISTS (SELECT 1 FROM hand_map m WHERE lower(m.id) = lower(s.id))
