SELECT *
FROM customer_staging
QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY change_id DESC) = 1
