WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(customer_email, ' ')) AS email
    FROM food_customers
    WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM food_customers
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN uses AS mine ON mine.customer_id = other_id
    JOIN uses AS theirs ON theirs.email = mine.email
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY 1
