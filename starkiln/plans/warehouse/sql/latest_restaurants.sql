SELECT * EXCLUDE (revision)
FROM food_restaurants
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY revision DESC) = 1
