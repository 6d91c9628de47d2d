SELECT
    foreign_key,
    missing_value,
    count(*) AS order_count,
    min(order_id) AS first_order_id,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount
FROM ${unresolved_order_keys}
GROUP BY ALL
