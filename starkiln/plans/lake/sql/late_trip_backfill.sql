WITH trips AS (
    SELECT
        *,
        (
            vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
            ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
            extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
            congestion_surcharge, airport_fee
        ) AS record,
        [year(tpep_pickup_datetime), month(tpep_pickup_datetime)] AS picked_up,
        [file_year::BIGINT, file_month] AS delivery
    FROM ${judged_trips}
),
counted AS (
    SELECT *
    FROM trips
    WHERE is_valid AND picked_up <= delivery AND picked_up IN (SELECT delivery FROM trips)
    QUALIFY period_ok OR NOT bool_or(period_ok) OVER (PARTITION BY record)
)
SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (period_ok) AS on_time_trips,
    count(*) FILTER (NOT period_ok) AS late_trips,
    coalesce(sum(fare) FILTER (period_ok), 0) AS revenue_before,
    sum(fare) AS revenue_after
FROM counted
GROUP BY ALL
