WITH uses (table_name, key_value) AS (
    SELECT
        'taxi_trips',
        vendorid || '|' || tpep_pickup_datetime || '|' || tpep_dropoff_datetime
            || '|' || pulocationid || '|' || dolocationid
    FROM taxi_trips
    UNION ALL SELECT 'taxi_zones', location_id::VARCHAR FROM taxi_zones
    UNION ALL SELECT 'trip_ledger', trip_id::VARCHAR FROM trip_ledger
    UNION ALL SELECT 'trip_appends', trip_id::VARCHAR FROM trip_appends
    UNION ALL SELECT 'customer_history', surrogate_key::VARCHAR FROM customer_history
    UNION ALL SELECT 'customer_staging', customer_id::VARCHAR FROM customer_staging
    UNION ALL SELECT 'food_orders', order_id::VARCHAR FROM food_orders
    UNION ALL SELECT 'food_customers', customer_id::VARCHAR FROM food_customers
    UNION ALL SELECT 'food_restaurants', restaurant_id::VARCHAR FROM food_restaurants
    UNION ALL SELECT 'food_riders', rider_id::VARCHAR FROM food_riders
),
counts AS (SELECT table_name, key_value, count(*) AS n FROM uses GROUP BY ALL),
names AS (
    SELECT unnest([
        'taxi_trips', 'taxi_zones', 'trip_ledger', 'trip_appends', 'customer_history',
        'customer_staging', 'food_orders', 'food_customers', 'food_restaurants', 'food_riders'
    ]) AS table_name
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_rows,
    count(key_value) AS distinct_keys,
    count(key_value) FILTER (n > 1) AS repeated_keys,
    row_count - null_key_rows - distinct_keys AS surplus_rows,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM names
LEFT JOIN counts USING (table_name)
GROUP BY table_name
