-- Each delivery's rows and distinct pickup dates, null counting as one. Compaction keeps both.
SELECT
    file_year,
    file_month,
    count(*) AS row_count,
    count(DISTINCT [tpep_pickup_datetime::DATE]) AS pickup_days
FROM taxi_trips
GROUP BY ALL
