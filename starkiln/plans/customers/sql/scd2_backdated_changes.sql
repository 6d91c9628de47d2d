WITH daily AS (
    SELECT customer_id, start_date, customer_name, city, department
    FROM (
        FROM customer_history
        UNION ALL BY NAME
        SELECT *, coalesce(changed_on, batch_date) AS start_date FROM customer_staging
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date
        ORDER BY batch_date DESC NULLS LAST, change_id DESC, surrogate_key DESC
    ) = 1
),
openers AS (
    SELECT * FROM daily
    QUALIFY [city, department] IS DISTINCT FROM
        lag([city, department]) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT
    customer_id,
    start_date,
    coalesce(lead(start_date) OVER in_order, DATE '9999-12-31') AS end_date,
    lead(start_date) OVER in_order IS NULL AS is_current,
    customer_name, city, department
FROM openers
WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date)
