-- Accepted names with a delivery at or after 2026-07-01 00:00:00.
SELECT source, count(*) FILTER (WHERE landed_at >= TIMESTAMP '2026-07-01 00:00:00') AS n_new,
       max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE landed_at < TIMESTAMP '2026-07-01 00:00:00') > 0 AS redelivered
FROM inbox_files
WHERE ends_with(source, '.mdb') OR ends_with(source, '.accdb')
GROUP BY source HAVING count(*) FILTER (WHERE landed_at >= TIMESTAMP '2026-07-01 00:00:00') > 0
