WITH timed AS (
    SELECT
        order_id,
        rider_id,
        if(delivered_at >= ordered_at, (epoch_us(delivered_at) - epoch_us(ordered_at)) // 1000000, NULL)
            AS seconds
    FROM ${delivered_orders}
)
SELECT
    rider_id,
    rider_name,
    count(order_id) AS deliveries,
    count(seconds) AS timed_deliveries,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(9 * count(seconds) + 9) // 10] AS p90_seconds,
    count(*) FILTER (seconds > 3600) AS late_deliveries
FROM ${latest_riders} AS riders
LEFT JOIN timed USING (rider_id)
GROUP BY 1, 2
