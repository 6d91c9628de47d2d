SELECT
    file_year,
    file_month,
    count(*) AS row_count,
    count(*) - count(vendorid) AS null_vendorid,
    count(*) - count(passenger_count) AS null_passenger_count,
    count(*) - count(trip_distance) AS null_trip_distance,
    count(*) - count(fare_amount) AS null_fare_amount,
    count(*) - count(total_amount) AS null_total_amount,
    count(*) - count(pulocationid) AS null_pulocationid,
    count(*) - count(dolocationid) AS null_dolocationid,
    count(*) FILTER (fare_amount <= 0) AS negative_fare,
    count(*) FILTER (trip_distance <= 0) AS zero_distance,
    count(*) FILTER (passenger_count <= 0) AS zero_passengers,
    count(*) FILTER (passenger_count > 6) AS too_many_passengers,
    count(*) FILTER (tpep_pickup_datetime > tpep_dropoff_datetime) AS invalid_timestamps
FROM taxi_trips
GROUP BY ALL
