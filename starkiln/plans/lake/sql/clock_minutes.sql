SELECT
    (n // 60 * 100 + n % 60)::INT AS time_key,
    printf('%02d:%02d:00', n // 60, n % 60) AS full_time,
    CASE
        WHEN n // 60 < 5 THEN 'Late Night' WHEN n // 60 < 9 THEN 'Morning Rush'
        WHEN n // 60 < 12 THEN 'Late Morning' WHEN n // 60 < 16 THEN 'Afternoon'
        WHEN n // 60 < 20 THEN 'Evening Rush' ELSE 'Night'
    END AS time_of_day
FROM range(1440) AS minutes (n)
