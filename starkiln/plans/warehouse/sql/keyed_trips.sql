-- The relational trip fact without its trip_id.
SELECT
    pickup_location_id AS pulocation_key,
    dropoff_location_id AS dolocation_key,
    strftime(pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
    strftime(pickup_datetime, '%H%M')::INT AS pickup_time_key,
    strftime(dropoff_datetime, '%Y%m%d')::INT AS dropoff_date_key,
    strftime(dropoff_datetime, '%H%M')::INT AS dropoff_time_key,
    payment_type AS payment_key,
    vendor_id AS vendor_key,
    rate_code_id AS ratecode_key,
    passenger_count,
    try_cast(trip_distance::VARCHAR AS DECIMAL(10, 3)) AS trip_distance,
    try_cast(
        COLUMNS('_amount$|^extra$|^mta_tax$|^improvement_surcharge$')::VARCHAR AS DECIMAL(10, 2)
    ),
    left(store_and_fwd_flag, 1) AS store_and_fwd_flag
FROM ${bronze_to_silver}
WHERE (pickup_location_id IS NULL OR pickup_location_id IN (SELECT location_id FROM taxi_zones))
    AND (dropoff_location_id IS NULL OR dropoff_location_id IN (SELECT location_id FROM taxi_zones))
    AND year(pickup_datetime) BETWEEN 2023 AND 2025
    AND year(dropoff_datetime) BETWEEN 2023 AND 2025
    AND (payment_type BETWEEN 1 AND 6) IS NOT FALSE
    AND (vendor_id IN (1, 2)) IS NOT FALSE
    AND (rate_code_id BETWEEN 1 AND 6) IS NOT FALSE
