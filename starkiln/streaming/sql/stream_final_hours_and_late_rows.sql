-- The outcome when deliveries arrive in order. The last one closes no hour yet.
WITH trips AS (
    SELECT
        *,
        date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        (12 * (file_year - year(hour_start)) + file_month - month(hour_start) BETWEEN 0 AND 3)
            IS TRUE AS plausible,
        if(plausible AND is_valid, hour_start - INTERVAL 2 DAY, NULL) AS closes_before
    FROM ${judged_trips}
),
lined AS (
    SELECT *, max(closes_before) OVER (
        ORDER BY file_year, file_month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS line
    FROM trips
),
judged AS (
    SELECT
        hour_start,
        exact_fare,
        CASE
            WHEN NOT plausible THEN 'wrong_clock'
            WHEN NOT is_valid THEN 'invalid'
            WHEN hour_start < line THEN 'late'
            WHEN hour_start < max(line) FILTER (plausible AND is_valid) OVER () THEN 'final'
            ELSE 'open'
        END AS status
    FROM lined
)
SELECT hour_start, status, count(*) AS trips, coalesce(sum(exact_fare), 0)::DOUBLE AS revenue
FROM judged
GROUP BY ALL
