WITH moments AS (
    SELECT
        pickup_borough, pickup_datetime,
        unnest(range(date_trunc('minute', pickup_datetime), dropoff_datetime, INTERVAL 1 MINUTE))
            AS moment
    FROM ${labelled_trips}
),
under_way AS (
    SELECT pickup_borough, moment, count(*) AS n
    FROM moments
    WHERE pickup_datetime <= moment
    GROUP BY ALL
)
SELECT
    pickup_borough,
    moment::DATE AS full_date,
    max(n) AS peak_trips,
    strftime(first(moment ORDER BY n DESC, moment), '%H%M')::INT AS peak_time_key,
    sum(n)::BIGINT AS trip_minutes
FROM under_way
GROUP BY 1, 2
