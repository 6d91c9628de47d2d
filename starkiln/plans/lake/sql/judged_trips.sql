-- Every raw trip with its rounded values and the outcome of each cleaning rule.
WITH rounded AS (
    SELECT
        *,
        coalesce(try_cast(fare_amount::VARCHAR AS DECIMAL(18, 2))::DOUBLE, fare_amount) AS fare,
        coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(18, 2))::DOUBLE, total_amount) AS total,
        coalesce(try_cast(tip_amount::VARCHAR AS DECIMAL(18, 2))::DOUBLE, tip_amount) AS tip,
        coalesce(try_cast(trip_distance::VARCHAR AS DECIMAL(18, 2))::DOUBLE, trip_distance) AS miles,
        round(
            date_diff(
                'second',
                date_trunc('second', tpep_pickup_datetime),
                date_trunc('second', tpep_dropoff_datetime)
            ) / 60,
            2
        ) AS minutes
    FROM taxi_trips
),
tested AS (
    SELECT
        *,
        try_cast(fare::VARCHAR AS DECIMAL(30, 2)) AS exact_fare,
        (isfinite(fare) AND fare > 0) IS TRUE AS fare_ok,
        (miles > 0 AND miles < 500) IS TRUE AS distance_ok,
        (passenger_count BETWEEN 1 AND 6) IS TRUE AS passengers_ok,
        (isfinite(total) AND total > 0) IS TRUE AS total_ok,
        (tpep_pickup_datetime < tpep_dropoff_datetime) IS TRUE AS time_order_ok,
        (minutes > 0 AND minutes < 300) IS TRUE AS duration_ok,
        (year(tpep_pickup_datetime) = file_year AND month(tpep_pickup_datetime) = file_month)
            IS TRUE AS period_ok
    FROM rounded
)
SELECT
    *,
    fare_ok AND distance_ok AND passengers_ok AND total_ok AND duration_ok AS is_valid,
    is_valid AND period_ok AS is_kept
FROM tested
