WITH daily AS (
    SELECT
        pickup_location_id AS location_id, pickup_date AS day, count(*) AS n, sum(exact_fare) AS fares
    FROM ${priced_trips}
    GROUP BY ALL
),
days AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))
        ::DATE AS pickup_date
    FROM (SELECT DISTINCT day FROM daily)
),
grid AS (
    SELECT location_id, unnest((SELECT list(pickup_date) FROM days)) AS pickup_date FROM taxi_zones
),
sums AS (
    SELECT
        grid.location_id,
        pickup_date,
        sum(n) FILTER (day = pickup_date) AS trips,
        sum(fares) FILTER (day = pickup_date) AS revenue,
        sum(fares) FILTER (day >= pickup_date - 6) AS revenue_7d,
        sum(fares) FILTER (day >= date_trunc('month', pickup_date)) AS revenue_mtd,
        sum(n) FILTER (day = pickup_date - 7) AS trips_week_before
    FROM grid
    LEFT JOIN daily
        ON daily.location_id = grid.location_id AND day BETWEEN pickup_date - 31 AND pickup_date
    GROUP BY 1, 2
)
SELECT
    location_id,
    pickup_date,
    coalesce(trips, 0)::BIGINT AS trips,
    try_cast(coalesce(COLUMNS('^revenue'), 0) AS DECIMAL(20, 2)),
    coalesce(trips_week_before, 0)::BIGINT AS trips_week_before
FROM sums
