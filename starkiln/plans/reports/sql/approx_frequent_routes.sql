SELECT
    pickup_location_id,
    dropoff_location_id,
    count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM ${bronze_to_silver}
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 500 * estimated_trips >= total_trips
