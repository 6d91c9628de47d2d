SELECT
    pickup_borough,
    row_number() OVER (
        PARTITION BY pickup_borough ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
    )::INT AS route_rank,
    pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone,
    count(*) AS trips,
    sum(fare_amount) AS revenue,
    list_sort(list(trip_duration_mins))[(count(*) + 1) // 2] AS median_mins
FROM ${labelled_trips}
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 3, 4, 5, 6
QUALIFY route_rank <= 5
