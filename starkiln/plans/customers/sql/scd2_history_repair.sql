WITH placed AS (
    SELECT
        *,
        lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, surrogate_key)
            AS next_start
    FROM customer_history
)
SELECT
    surrogate_key, customer_id, customer_name, city, department, start_date,
    coalesce(next_start, DATE '9999-12-31') AS end_date,
    next_start IS NULL AS is_current,
    placed.end_date <> coalesce(next_start, DATE '9999-12-31')
        OR placed.is_current <> (next_start IS NULL) AS repaired
FROM placed
