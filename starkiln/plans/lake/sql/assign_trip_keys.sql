SELECT
    (pickup_year * 100 + pickup_month) * 10000000000 + row_number() OVER (
        PARTITION BY pickup_year, pickup_month
        ORDER BY
            pickup_datetime, dropoff_datetime, pickup_location_id NULLS FIRST,
            dropoff_location_id NULLS FIRST, vendor_id NULLS FIRST, total_amount
    ) AS trip_key,
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, vendor_id,
    total_amount
FROM ${bronze_to_silver}
