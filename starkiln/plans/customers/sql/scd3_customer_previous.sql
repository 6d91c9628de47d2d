WITH steps AS (
    SELECT
        *,
        row_number() OVER in_order AS step,
        lag(city) OVER in_order AS old_city,
        lag(department) OVER in_order AS old_department
    FROM (FROM ${current_customers} UNION ALL BY NAME FROM ${daily_staged_records})
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_date NULLS FIRST)
),
flagged AS (
    SELECT
        *,
        step > 1 AND city IS DISTINCT FROM old_city AS moved,
        step > 1 AND department IS DISTINCT FROM old_department AS transferred
    FROM steps
)
SELECT
    customer_id,
    last(customer_name ORDER BY step) AS customer_name,
    last(city ORDER BY step) AS city,
    last(old_city ORDER BY step) FILTER (moved) AS previous_city,
    max(batch_date) FILTER (moved) AS city_changed_on,
    last(department ORDER BY step) AS department,
    last(old_department ORDER BY step) FILTER (transferred) AS previous_department,
    max(batch_date) FILTER (transferred) AS department_changed_on
FROM flagged
GROUP BY 1
