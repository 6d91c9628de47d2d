WITH versions AS (
    SELECT 0 AS version, * FROM trip_ledger
    UNION ALL BY NAME SELECT unnest([1, 2]) AS version, * FROM ${raised_ledger}
    UNION ALL BY NAME SELECT 2 AS version, * FROM trip_appends
    UNION ALL BY NAME SELECT unnest([3, 4]) AS version, * FROM ${versioned_trip_table}
)
SELECT
    version,
    vendor_id,
    if(version < 2, 9, 11) AS column_count,
    count(*) AS row_count,
    count(DISTINCT trip_id) AS trips,
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_total,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS amount_total,
    if(version < 2, NULL, count(payment_method)) AS with_payment_method
FROM versions
GROUP BY 1, 2
