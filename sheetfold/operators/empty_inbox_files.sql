-- Accepted inbox names without any sheet row.
SELECT source, 'rejected' AS status, 'missing_header' AS reason, count(*) AS n_deliveries
FROM inbox_files i
WHERE (ends_with(source, '.mdb') OR ends_with(source, '.accdb'))
  AND NOT EXISTS (SELECT 1 FROM sheet_rows s WHERE s.source = i.source)
GROUP BY source
