SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, pickup_zone,
    dropoff_location_id, dropoff_zone, fare_amount, total_amount
FROM ${labelled_trips}
WHERE vendor_id NOT IN (1, 2)
