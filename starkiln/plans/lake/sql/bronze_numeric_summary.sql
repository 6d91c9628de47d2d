WITH measures AS (
    SELECT
        file_year,
        file_month,
        unnest(['fare_amount', 'trip_distance', 'passenger_count', 'total_amount']) AS column_name,
        unnest([fare_amount, trip_distance, passenger_count::DOUBLE, total_amount]) AS x
    FROM taxi_trips
)
SELECT
    file_year,
    file_month,
    column_name,
    count(*) FILTER (isfinite(x)) AS value_count,
    count(*) FILTER (NOT isfinite(x)) AS non_finite,
    avg(x) FILTER (isfinite(x)) AS mean_value,
    stddev_samp(x) FILTER (isfinite(x)) AS std_dev,
    min(x) FILTER (isfinite(x)) AS min_value,
    max(x) FILTER (isfinite(x)) AS max_value
FROM measures
GROUP BY ALL
