WITH bands (highest, trip_size) AS (
    VALUES
        (1, 'Short (0-1 mile)'), (3, 'Medium (1-3 miles)'), (10, 'Long (3-10 miles)'),
        (500, 'Very Long (10+ miles)')
)
SELECT trip_size, count(*) AS trips, (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_fare
FROM ${priced_trips} AS priced
ASOF JOIN bands ON trip_distance <= highest
GROUP BY 1
