SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    total_amount, copies, deliveries, first_delivery
FROM (
    SELECT
        * EXCLUDE (file_year, file_month),
        count(*) AS copies,
        count(DISTINCT (file_year, file_month)) AS deliveries,
        min(file_year::BIGINT * 100 + file_month) AS first_delivery
    FROM taxi_trips
    GROUP BY ALL
)
WHERE copies > 1
