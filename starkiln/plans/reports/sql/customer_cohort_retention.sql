WITH dated AS (
    SELECT *, min(ordered_at) OVER (PARTITION BY customer_id) AS first_order
    FROM ${delivered_orders}
    WHERE customer_id IS NOT NULL AND year(ordered_at) BETWEEN 2023 AND 2025
),
cohorts AS (
    SELECT
        strftime(first_order, '%Y%m')::INT AS cohort_month,
        date_diff('month', first_order, ordered_at)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT
    *,
    first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_customers / cohort_size AS retention
FROM cohorts
