SELECT
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    try_cast(passenger_count AS INT) AS passenger_count,
    miles AS trip_distance,
    try_cast(ratecodeid AS INT) AS rate_code_id,
    store_and_fwd_flag,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    try_cast(payment_type AS INT) AS payment_type,
    fare AS fare_amount,
    extra,
    mta_tax,
    tip AS tip_amount,
    tolls_amount,
    improvement_surcharge,
    total AS total_amount,
    congestion_surcharge,
    airport_fee,
    tpep_pickup_datetime::DATE AS pickup_date,
    year(tpep_pickup_datetime)::INT AS pickup_year,
    month(tpep_pickup_datetime)::INT AS pickup_month,
    minutes AS trip_duration_mins
FROM ${judged_trips}
WHERE is_kept
