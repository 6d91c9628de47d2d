WITH candidates AS (
    SELECT *, unnest(['silver', 'unfiltered']) AS candidate, unnest([is_kept, true]) AS counts
    FROM ${judged_trips}
),
measured AS (
    SELECT
        file_year,
        file_month,
        candidate,
        [
            count(*) FILTER (counts),
            count(*) FILTER (counts AND fare <= 0),
            count(*) FILTER (counts AND miles <= 0),
            count(*) FILTER (counts AND passenger_count <= 0),
            count(*) FILTER (counts AND passenger_count IS NULL),
            count(*) FILTER (counts AND year(tpep_pickup_datetime) <> file_year),
            count(*) FILTER (counts AND month(tpep_pickup_datetime) <> file_month),
            count(*) FILTER (counts AND tpep_pickup_datetime >= tpep_dropoff_datetime),
            count(*) FILTER (counts AND minutes <= 0)
        ] AS figures
    FROM candidates
    GROUP BY ALL
),
checks AS (
    SELECT
        * EXCLUDE (figures),
        unnest(range(1, 10))::INT AS check_no,
        unnest([
            'row_count', 'fare', 'distance', 'passengers', 'null_passengers', 'year', 'month',
            'time_order', 'duration'
        ]) AS check_name,
        unnest(figures) AS observed
    FROM measured
),
judged AS (SELECT *, if(check_no = 1, observed > 2000000, observed = 0) AS passed FROM checks)
SELECT
    *,
    check_no IS NOT DISTINCT FROM min(check_no) FILTER (NOT passed)
        OVER (PARTITION BY file_year, file_month, candidate) AS first_failure
FROM judged
