SELECT
    file_year,
    file_month,
    vendorid AS vendor_id,
    count(*) AS rows_seen,
    count(*) FILTER (NOT is_kept) AS rows_rejected,
    count(*) FILTER (NOT fare_ok) AS bad_fare,
    count(*) FILTER (NOT total_ok) AS bad_total,
    count(*) FILTER (NOT distance_ok) AS bad_distance,
    count(*) FILTER (NOT passengers_ok) AS bad_passengers,
    count(*) FILTER (NOT duration_ok) AS bad_duration,
    count(*) FILTER (NOT period_ok) AS bad_period,
    rows_rejected / rows_seen AS reject_rate,
    10 * rows_rejected > rows_seen OR (vendorid IN (1, 2)) IS NOT TRUE AS alert
FROM ${judged_trips}
GROUP BY 1, 2, 3
