-- Accepted inbox names with their latest delivery, numbered in name order.
WITH a AS (
    SELECT * FROM inbox_files WHERE ends_with(source, '.mdb') OR ends_with(source, '.accdb')
), l AS (
    SELECT source, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at, count(*) AS n_deliveries
    FROM a GROUP BY source
)
SELECT source, file_id, landed_at, n_deliveries, CAST(row_number() OVER (ORDER BY source) AS INTEGER) AS seq FROM l
