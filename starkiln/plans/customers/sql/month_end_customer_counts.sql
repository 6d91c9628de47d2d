WITH standing AS (
    SELECT last_day(month) AS month_end, customer_id, city, department
    FROM generate_series(DATE '2022-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months (month)
    JOIN customer_history ON start_date <= last_day(month) AND last_day(month) < end_date
    QUALIFY row_number() OVER (
        PARTITION BY month, customer_id ORDER BY start_date DESC, surrogate_key DESC
    ) = 1
)
SELECT
    now.month_end, now.city, now.department,
    count(*) AS customers,
    count(*) - count(earlier.customer_id) AS arrivals
FROM standing AS now
LEFT JOIN standing AS earlier ON earlier.customer_id = now.customer_id
    AND last_day(earlier.month_end + 1) = now.month_end
    AND earlier.city IS NOT DISTINCT FROM now.city
    AND earlier.department IS NOT DISTINCT FROM now.department
WHERE year(now.month_end) >= 2023
GROUP BY 1, 2, 3
