-- One row per order and foreign key that no dimension has.
WITH latest AS (FROM ${latest_orders}),
unresolved (order_id, total_amount, foreign_key, missing_value) AS (
    SELECT order_id, total_amount, 'customer_key', customer_id
    FROM latest ANTI JOIN food_customers USING (customer_id)
    UNION ALL
    SELECT order_id, total_amount, 'restaurant_key', restaurant_id
    FROM latest ANTI JOIN food_restaurants USING (restaurant_id)
    UNION ALL
    SELECT order_id, total_amount, 'rider_key', rider_id
    FROM latest ANTI JOIN food_riders USING (rider_id)
    UNION ALL
    SELECT order_id, total_amount, 'order_date_key', strftime(ordered_at, '%Y%m%d')::BIGINT
    FROM latest WHERE year(ordered_at) NOT BETWEEN 2023 AND 2025
    UNION ALL
    SELECT order_id, total_amount, 'delivery_date_key', strftime(delivered_at, '%Y%m%d')::BIGINT
    FROM latest WHERE year(delivered_at) NOT BETWEEN 2023 AND 2025
)
SELECT * FROM unresolved WHERE missing_value IS NOT NULL
