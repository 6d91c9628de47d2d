SELECT
    order_id,
    customer_id AS customer_key,
    restaurant_id AS restaurant_key,
    rider_id AS rider_key,
    strftime(ordered_at, '%Y%m%d')::INT AS order_date_key,
    strftime(delivered_at, '%Y%m%d')::INT AS delivery_date_key,
    items_ordered,
    total_amount,
    delivery_fee,
    left(order_status, 30) AS order_status,
    left(payment_method, 50) AS payment_method
FROM ${latest_orders}
WHERE order_id NOT IN (SELECT order_id FROM ${unresolved_order_keys})
