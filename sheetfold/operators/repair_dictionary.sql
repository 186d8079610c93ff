-- One name per old id ignoring case: the smallest spelling of the id, and the smallest
-- non-NULL name cut to 255 characters (lower-case form first, exact text next).
SELECT min(id) AS id,
       first(left(name, 255) ORDER BY lower(left(name, 255)), left(name, 255)) FILTER (WHERE name IS NOT NULL) AS name
FROM hand_map
GROUP BY lower(id)
