-- Staged rows staged earlier than the latest staging time of rows with a smaller pk.
WITH p AS (
    SELECT pk, staged_at, max(staged_at) OVER (ORDER BY pk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM batch_rows
)
SELECT pk, staged_at, prior_max FROM p WHERE staged_at < prior_max
