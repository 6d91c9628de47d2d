SELECT
    vendor_name,
    count(*) AS total_trips,
    try_cast(sum(exact_fare) AS DECIMAL(15, 2)) AS total_revenue,
    try_cast((2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(10, 2)) AS avg_fare
FROM ${priced_trips}
GROUP BY 1
