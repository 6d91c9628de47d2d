-- The true figures behind the estimates of distinct customers.
SELECT
    res_city AS restaurant_city,
    coalesce(month_key, 0) AS month_key,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, (year(ordered_at) * 100 + month(ordered_at))::INT AS month_key FROM ${latest_orders}
) AS dated
LEFT JOIN ${latest_restaurants} AS restaurants USING (restaurant_id)
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY res_city, ROLLUP (dated.month_key)
