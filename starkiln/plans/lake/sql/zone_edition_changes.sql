WITH edition AS (
    SELECT location_id, borough, zone_name, service_zone
    FROM ${zone_csv_load}
    WHERE status = 'loaded'
),
changes AS (
    SELECT *, if(location_id IN (SELECT location_id FROM edition), 'update_before', 'delete') AS kind
    FROM (FROM taxi_zones EXCEPT FROM edition)
    UNION ALL
    SELECT *, if(location_id IN (SELECT location_id FROM taxi_zones), 'update_after', 'insert')
    FROM (FROM edition EXCEPT FROM taxi_zones)
),
trips AS (FROM ${bronze_to_silver})
SELECT
    location_id, kind AS change_type, borough, zone_name, service_zone,
    (SELECT count(*) FROM trips WHERE pickup_location_id = location_id) AS pickups,
    (SELECT count(*) FROM trips WHERE dropoff_location_id = location_id) AS dropoffs
FROM changes
