SELECT * EXCLUDE (revision)
FROM food_riders
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY revision DESC) = 1
