WITH pairs AS (
    SELECT
        staged.customer_id, change_id, is_current,
        [stored.city, stored.department] IS NOT DISTINCT FROM [staged.city, staged.department]
            AS agrees,
        stored.customer_name IS NOT DISTINCT FROM staged.customer_name AS same_name
    FROM ${latest_staged_records} AS staged
    LEFT JOIN customer_history AS stored USING (customer_id)
),
records AS (SELECT customer_id, count(DISTINCT change_id) AS n FROM customer_staging GROUP BY 1)
SELECT
    customer_id,
    change_id,
    CASE
        WHEN count(is_current) = 0 THEN 'new'
        WHEN NOT bool_or(is_current) THEN 'returning'
        WHEN NOT bool_or(is_current AND agrees) THEN 'changed'
        WHEN NOT bool_or(is_current AND agrees AND same_name) THEN 'name_only'
        ELSE 'unchanged'
    END AS change_class,
    count(*) FILTER (is_current AND NOT agrees) AS rows_to_close,
    max(n) AS staged_records
FROM pairs
JOIN records USING (customer_id)
GROUP BY 1, 2
