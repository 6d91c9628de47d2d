SELECT
    replace(replace(view_name, 'vw_', ''), 'taxi_trips', 'taxi_trips_enriched') AS table_name,
    row_count,
    column_count
FROM ${publish_gold_views}
