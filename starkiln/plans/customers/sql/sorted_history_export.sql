SELECT
    row_number() OVER (ORDER BY customer_name NULLS FIRST, start_date, surrogate_key) AS position, *
FROM customer_history
