SELECT * EXCLUDE (file_year, file_month), file_year AS year, printf('%02d', file_month) AS month
FROM taxi_trips
