WITH measured AS (
    SELECT
        file_year,
        file_month,
        [
            count(pickup_date),
            count(*) FILTER (fare_amount <= 0),
            count(*) FILTER (trip_distance <= 0),
            count(pickup_date),
            count(pickup_date) - count(vendor_id),
            count(pickup_date) - count(fare_amount),
            count(pickup_date) - count(pickup_borough),
            count(*) FILTER (vendor_id NOT IN (1, 2))
        ] AS figures
    FROM (SELECT DISTINCT file_year, file_month FROM taxi_trips) AS deliveries
    LEFT JOIN ${labelled_trips} AS gold ON pickup_year = file_year AND pickup_month = file_month
    GROUP BY ALL
),
checks AS (
    SELECT
        * EXCLUDE (figures),
        unnest(range(1, 9))::INT AS check_no,
        unnest([
            'silver_rows', 'silver_fare', 'silver_distance', 'gold_rows', 'null_vendor',
            'null_fare', 'null_borough', 'invalid_vendor'
        ]) AS check_name,
        unnest(figures) AS observed
    FROM measured
),
judged AS (
    SELECT *, if(check_no = 1, observed > 2000000, check_no IN (4, 7) OR observed = 0) AS passed
    FROM checks
)
SELECT
    *,
    check_no IS NOT DISTINCT FROM min(check_no) FILTER (NOT passed)
        OVER (PARTITION BY file_year, file_month) AS first_failure
FROM judged
