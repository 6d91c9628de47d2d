WITH totals AS (
    SELECT
        restaurant_id, res_city, res_name,
        count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM ${delivered_orders} AS delivered
    JOIN ${latest_restaurants} AS restaurants USING (restaurant_id)
    GROUP BY ALL
)
SELECT
    restaurant_id,
    res_city AS restaurant_city,
    row_number() OVER (PARTITION BY res_city ORDER BY revenue DESC, restaurant_id)::INT AS city_rank,
    res_name AS restaurant_name,
    order_count,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY res_city), 0) AS city_share
FROM totals
QUALIFY city_rank <= 3
