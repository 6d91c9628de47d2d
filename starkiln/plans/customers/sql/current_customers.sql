SELECT customer_id, customer_name, city, department
FROM customer_history
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY surrogate_key DESC) = 1
