WITH trips AS (FROM ${priced_trips}),
routes AS (
    SELECT
        pickup_location_id, dropoff_location_id, rate_code_id,
        count(*) AS route_trips,
        list_sort(list(cents))[(count(*) + 3) // 4] AS low,
        list_sort(list(cents))[(3 * count(*) + 3) // 4] AS high
    FROM trips
    GROUP BY 1, 2, 3
    HAVING count(*) >= 8
)
SELECT
    pickup_location_id, dropoff_location_id, rate_code_id, pickup_datetime, trip_distance,
    fare_amount, route_trips, low / 100 AS q1, high / 100 AS q3,
    if(cents > high, 'high', 'low') AS side
FROM trips
JOIN routes USING (pickup_location_id, dropoff_location_id, rate_code_id)
WHERE greatest(cents - high, low - cents) > 3 * greatest(high - low, 100)
