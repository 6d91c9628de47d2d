SELECT
    vendor_id,
    count(*) AS trip_count,
    sum(cents) / 100 AS total_fare,
    (2 * sum(cents) + trip_count) // (2 * trip_count) / 100 AS avg_fare,
    (2 * sum((trip_distance * 100)::BIGINT) + trip_count) // (2 * trip_count) / 100 AS avg_distance
FROM ${priced_trips}
GROUP BY 1
