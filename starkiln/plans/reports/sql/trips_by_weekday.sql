SELECT
    dayname(pickup_date) AS day_of_week,
    count(*) AS trips,
    try_cast((2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(10, 2)) AS avg_fare
FROM ${priced_trips}
WHERE pickup_year BETWEEN 2023 AND 2025
GROUP BY 1
