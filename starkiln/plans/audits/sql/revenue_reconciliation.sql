WITH sums AS (
    SELECT
        file_year,
        file_month,
        try_cast(payment_type AS INT) AS payment_type,
        sum(exact_fare) AS bronze_fare,
        sum(exact_fare) FILTER (NOT is_kept AND exact_fare > 0) AS rejected_charges,
        sum(exact_fare) FILTER (NOT is_kept AND exact_fare < 0) AS rejected_credits,
        sum(exact_fare) FILTER (is_kept) AS silver_fare,
        sum(exact_fare) FILTER (is_kept) AS gold_fare,
        sum(exact_fare) FILTER (
            is_kept AND (
                vendorid IN (1, 2) AND trips.payment_type BETWEEN 1 AND 6
                AND ratecodeid BETWEEN 1 AND 6
                AND pickup.zone_name IS NOT NULL AND dropoff.zone_name IS NOT NULL
            ) IS NOT TRUE
        ) AS unlabelled_fare
    FROM ${judged_trips} AS trips
    LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pulocationid
    LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = dolocationid
    GROUP BY 1, 2, 3
)
SELECT
    file_year, file_month, payment_type,
    try_cast(coalesce(COLUMNS('_fare$|^rejected_'), 0) AS DECIMAL(20, 2))
FROM sums
