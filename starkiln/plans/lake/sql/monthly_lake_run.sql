SELECT
    file_year,
    file_month,
    count(*) AS bronze_rows,
    count(*) FILTER (is_kept) AS silver_rows,
    CASE
        WHEN silver_rows = 0 THEN 'row_count'
        WHEN bool_or(is_kept AND vendorid IS NULL) THEN 'null_vendor'
        WHEN bool_or(is_kept AND vendorid NOT IN (1, 2)) THEN 'invalid_vendor'
    END AS failed_check,
    if(failed_check IS NULL, 'published', 'held') AS status,
    if(failed_check IS NULL, silver_rows, 0) AS gold_rows,
    if(failed_check IS NULL, sum(fare) FILTER (is_kept), 0) AS gold_revenue
FROM ${judged_trips}
GROUP BY file_year, file_month
