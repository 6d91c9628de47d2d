SELECT
    file_year,
    file_month,
    grouping(vendorid) = 1 AS all_vendors,
    vendorid AS vendor_id,
    count(*) AS bronze_rows,
    count(*) FILTER (is_kept) AS silver_rows,
    bronze_rows - silver_rows AS removed_rows,
    ((2000 * removed_rows + bronze_rows) // (2 * bronze_rows) * 0.1)::DECIMAL(4, 1) AS removed_pct
FROM ${judged_trips}
GROUP BY file_year, file_month, ROLLUP (vendorid)
