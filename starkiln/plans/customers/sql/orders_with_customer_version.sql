SELECT
    order_id, latest.customer_id, ordered_at::DATE AS order_date, total_amount,
    surrogate_key, city, department,
    count(surrogate_key) OVER (PARTITION BY order_id) AS matches
FROM ${latest_orders} AS latest
LEFT JOIN customer_history AS stored ON stored.customer_id = latest.customer_id
    AND start_date <= ordered_at::DATE AND ordered_at::DATE < end_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY start_date DESC, surrogate_key DESC) = 1
