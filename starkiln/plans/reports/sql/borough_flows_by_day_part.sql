SELECT
    pickup_borough, dropoff_borough, is_weekend, time_of_day,
    count(*) AS trips,
    sum(fare_amount) AS revenue,
    avg(trip_duration_mins) AS avg_duration_mins,
    60 * sum(trip_distance) / sum(trip_duration_mins) AS speed_mph,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough, is_weekend, time_of_day) AS share
FROM ${labelled_trips} AS gold
JOIN ${calendar_days} AS days ON full_date = pickup_date
JOIN ${clock_minutes} AS clock ON time_key = strftime(pickup_datetime, '%H%M')::INT
GROUP BY 1, 2, 3, 4
