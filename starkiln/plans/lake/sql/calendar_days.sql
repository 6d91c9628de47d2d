SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day::DATE AS full_date,
    dayname(day) AS day_of_week,
    isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
