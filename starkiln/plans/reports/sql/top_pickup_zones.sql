SELECT
    pickup_zone,
    pickup_borough,
    count(*) AS trips,
    try_cast(sum(exact_fare) AS DECIMAL(15, 2)) AS revenue
FROM ${priced_trips}
GROUP BY 1, 2
ORDER BY sum(exact_fare) DESC, 1 NULLS LAST, 2 NULLS LAST
LIMIT 10
