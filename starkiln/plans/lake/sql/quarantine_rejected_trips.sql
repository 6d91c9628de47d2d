WITH rejected AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(fare_ok, NULL, 'fare'),
            if(distance_ok, NULL, 'distance'),
            if(passengers_ok, NULL, 'passengers'),
            if(total_ok, NULL, 'total'),
            if(time_order_ok, NULL, 'time_order'),
            if(duration_ok, NULL, 'duration'),
            if(period_ok, NULL, 'period')
        ) AS reasons
    FROM ${judged_trips}
    WHERE NOT is_kept
)
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, file_year, file_month, split_part(reasons, ',', 1) AS first_reason, reasons
FROM rejected
