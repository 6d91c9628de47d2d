WITH edition AS (SELECT * FROM ${zone_csv_load} WHERE status = 'loaded'),
lost AS (SELECT location_id FROM taxi_zones EXCEPT SELECT location_id FROM edition)
SELECT
    pickup_datetime,
    pickup_location_id,
    pickup.borough AS pickup_borough,
    pickup.zone_name AS pickup_zone,
    pickup.service_zone AS pickup_service_zone,
    dropoff_location_id,
    dropoff.borough AS dropoff_borough,
    dropoff.zone_name AS dropoff_zone,
    dropoff.service_zone AS dropoff_service_zone,
    fare_amount,
    (pickup_location_id IN (FROM lost) OR dropoff_location_id IN (FROM lost)) IS TRUE AS lost_zone
FROM ${bronze_to_silver} AS trips
LEFT JOIN edition AS pickup ON pickup.location_id = pickup_location_id
LEFT JOIN edition AS dropoff ON dropoff.location_id = dropoff_location_id
