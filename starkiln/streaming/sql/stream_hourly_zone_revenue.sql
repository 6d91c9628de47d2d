SELECT
    date_trunc('hour', pickup_datetime) AS hour_start,
    pickup_location_id,
    pickup_zone,
    count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(fare_amount) AS revenue,
    max(fare_amount) AS max_fare
FROM ${labelled_trips}
GROUP BY ALL
