WITH trips AS (
    SELECT
        *,
        pickup_location_id IN (SELECT location_id FROM taxi_zones) AS pickup_known,
        dropoff_location_id IN (SELECT location_id FROM taxi_zones) AS dropoff_known
    FROM ${bronze_to_silver}
),
uses AS (
    SELECT
        unnest(range(1, 10)) AS key_no,
        unnest([
            pickup_location_id, dropoff_location_id,
            strftime(pickup_datetime, '%Y%m%d')::INT, strftime(dropoff_datetime, '%Y%m%d')::INT,
            strftime(pickup_datetime, '%H%M')::INT, strftime(dropoff_datetime, '%H%M')::INT,
            payment_type, vendor_id, rate_code_id
        ]) AS key_value,
        unnest([
            pickup_known, dropoff_known,
            year(pickup_datetime) BETWEEN 2023 AND 2025,
            year(dropoff_datetime) BETWEEN 2023 AND 2025,
            true, true,
            payment_type BETWEEN 1 AND 6, vendor_id IN (1, 2), rate_code_id BETWEEN 1 AND 6
        ]) AS known
    FROM trips
),
names (key_no, foreign_key) AS (
    VALUES
        (1, 'pulocation_key'), (2, 'dolocation_key'), (3, 'pickup_date_key'),
        (4, 'dropoff_date_key'), (5, 'pickup_time_key'), (6, 'dropoff_time_key'),
        (7, 'payment_key'), (8, 'vendor_key'), (9, 'ratecode_key')
)
SELECT
    foreign_key,
    count(uses.key_no) - count(key_value) AS null_rows,
    count(key_value) FILTER (known) AS matched_rows,
    count(key_value) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT key_value) FILTER (NOT known) AS orphan_values,
    orphan_rows = 0 AS passed
FROM names
LEFT JOIN uses ON uses.key_no = names.key_no
GROUP BY foreign_key
