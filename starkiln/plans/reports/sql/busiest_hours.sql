SELECT
    hour(pickup_datetime)::INT AS hour,
    count(*) AS trip_count,
    (2 * sum(cents) + trip_count) // (2 * trip_count) / 100 AS avg_fare
FROM ${priced_trips}
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
