WITH views (view_name, row_count, column_count) AS (
    VALUES
        ('vw_fact_taxi_trips', (SELECT count(*) FROM ${labelled_trips}), 29),
        ('vw_dim_vendor', 2, 2),
        ('vw_dim_payment', 6, 2),
        ('vw_dim_rate', 6, 2),
        ('vw_dim_location', (SELECT count(*) FROM taxi_zones), 4),
        ('vw_dim_date', 1096, 10),
        ('vw_dim_time', 1440, 6)
)
SELECT * FROM views
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT, NULL FROM views
