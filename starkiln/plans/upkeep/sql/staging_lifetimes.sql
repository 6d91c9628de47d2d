-- The daily staging versions and which of them are past retention, without file figures.
SELECT
    (row_number() OVER in_order - 1)::INT AS version,
    batch_date AS committed_on,
    lead(batch_date) OVER in_order AS superseded_on,
    count(*) AS row_count,
    (max(batch_date) OVER () + 4 - superseded_on > 7) IS TRUE AS stale
FROM customer_staging
GROUP BY batch_date
WINDOW in_order AS (ORDER BY batch_date)
