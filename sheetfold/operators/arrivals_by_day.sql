-- Deliveries, accepted deliveries and bytes per landing date.
SELECT CAST(landed_at AS DATE) AS day, count(*) AS n_files,
       count(*) FILTER (WHERE ends_with(source, '.mdb') OR ends_with(source, '.accdb')) AS n_accepted,
       CAST(sum(n_bytes) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE n_bytes IS NULL) AS n_unknown_size
FROM inbox_files GROUP BY CAST(landed_at AS DATE)
