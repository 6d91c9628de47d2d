SELECT
    nullif(lower(trim(cuisine_type, ' ')), '') AS cuisine,
    (year(ordered_at) * 100 + month(ordered_at))::INT AS month_key,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(delivery_fee), 0)::DECIMAL(20, 2) AS fees,
    (
        ((200 * abs(revenue))::BIGINT + count(total_amount)) // nullif(2 * count(total_amount), 0)
            * sign(revenue) * 0.01
    )::DECIMAL(10, 2) AS avg_order_value,
    count(*) FILTER (delivered_at::DATE > ordered_at::DATE) AS later_day_deliveries
FROM ${delivered_orders} AS delivered
LEFT JOIN ${latest_restaurants} AS restaurants USING (restaurant_id)
GROUP BY 1, 2
