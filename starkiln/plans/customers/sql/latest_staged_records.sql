SELECT *
FROM customer_staging
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, change_id DESC) = 1
