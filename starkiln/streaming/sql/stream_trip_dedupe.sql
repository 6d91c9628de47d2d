SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM taxi_trips
