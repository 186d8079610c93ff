-- Distinct category texts with their first slot and the length of the list.
SELECT category, CAST(min(slot) AS INTEGER) AS slot, CAST((SELECT count(*) FROM category_slots) AS INTEGER) AS n_slots
FROM category_slots GROUP BY category
