-- Per exact non-NULL name: distinct ids ignoring case, and rows.
SELECT name, count(DISTINCT lower(id)) AS n_ids, count(*) AS n_rows FROM hand_map WHERE name IS NOT NULL GROUP BY name
