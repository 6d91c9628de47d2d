WITH staged AS (
    SELECT *, max(batch_date) OVER () AS merged_on FROM ${latest_staged_records}
),
closed AS (
    SELECT stored.* REPLACE (
        coalesce(merged_on, end_date) AS end_date, (is_current AND merged_on IS NULL) AS is_current
    )
    FROM customer_history AS stored
    LEFT JOIN staged ON staged.customer_id = stored.customer_id AND is_current
        AND (staged.city, staged.department) IS DISTINCT FROM (stored.city, stored.department)
)
SELECT * FROM closed
UNION ALL
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM closed) + rank() OVER (ORDER BY customer_id),
    customer_id, customer_name, city, department, merged_on, DATE '9999-12-31', true
FROM staged
WHERE customer_id NOT IN (SELECT customer_id FROM closed WHERE is_current)
