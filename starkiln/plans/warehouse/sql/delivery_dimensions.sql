WITH members (dimension, member_id, full_name, full_city, full_detail, width) AS (
    SELECT 'customer', customer_id, customer_name, customer_city, customer_email, 50
    FROM food_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY revision DESC) = 1
    UNION ALL
    SELECT 'restaurant', restaurant_id, res_name, res_city, cuisine_type, 30
    FROM ${latest_restaurants}
    UNION ALL
    SELECT 'rider', rider_id, rider_name, NULL, rider_phone, 15 FROM ${latest_riders}
)
SELECT
    dimension,
    member_id,
    left(full_name, 100) AS member_name,
    left(full_city, 30) AS city,
    left(full_detail, width) AS detail,
    (member_name <> full_name OR city <> full_city OR detail <> full_detail) IS TRUE AS was_cut
FROM members
