WITH stored AS (FROM ${current_customers}),
staged AS (SELECT customer_id, customer_name, city, department FROM ${latest_staged_records})
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN staged USING (customer_id)
UNION ALL
SELECT
    staged.*,
    CASE
        WHEN stored.customer_id IS NULL THEN 'inserted'
        WHEN staged IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END
FROM staged
LEFT JOIN stored ON stored.customer_id = staged.customer_id
