SELECT
    grouping(month_key, vendor_name, payment_name, pickup_borough)::INT AS rolled_up,
    month_key, vendor_name, payment_name, pickup_borough,
    count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(fare_amount) AS revenue,
    count(DISTINCT pickup_location_id) AS pickup_zones
FROM (SELECT *, pickup_year * 100 + pickup_month AS month_key FROM ${labelled_trips})
GROUP BY CUBE (month_key, vendor_name, payment_name, pickup_borough)
HAVING count(*) > 0
