WITH openers AS (
    SELECT * FROM ${daily_staged_records}
    QUALIFY [city, department] IS DISTINCT FROM
        lag([city, department]) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT
    customer_id,
    batch_date AS start_date,
    coalesce(lead(batch_date) OVER in_order, DATE '9999-12-31') AS end_date,
    lead(batch_date) OVER in_order IS NULL AS is_current,
    change_id, customer_name, city, department
FROM openers
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_date)
