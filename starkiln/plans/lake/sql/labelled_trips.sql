-- The gold fact without its surrogate key.
SELECT
    vendor_id,
    CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' END
        AS vendor_name,
    pickup_location_id,
    pickup.borough AS pickup_borough,
    pickup.zone_name AS pickup_zone,
    pickup.service_zone AS pickup_service_zone,
    dropoff_location_id,
    dropoff.borough AS dropoff_borough,
    dropoff.zone_name AS dropoff_zone,
    dropoff.service_zone AS dropoff_service_zone,
    rate_code_id,
    CASE rate_code_id
        WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
    END AS rate_name,
    payment_type,
    CASE payment_type
        WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
    END AS payment_name,
    pickup_datetime, dropoff_datetime, pickup_date, pickup_year, pickup_month,
    trip_duration_mins, passenger_count, trip_distance,
    fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee
FROM ${bronze_to_silver} AS trips
LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pickup_location_id
LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = dropoff_location_id
