-- Names delivered two or more times.
SELECT source, count(*) AS n_deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM inbox_files GROUP BY source HAVING count(*) >= 2
