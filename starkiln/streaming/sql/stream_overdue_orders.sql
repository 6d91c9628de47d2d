WITH steps AS (SELECT *, lower(trim(order_status, ' ')) AS status FROM food_orders),
openings AS (
    SELECT * FROM steps
    WHERE status = 'placed' AND ordered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision) = 1
),
matched_orders AS (
    SELECT
        openings.order_id,
        CASE
            WHEN closing.order_id IS NULL THEN 'open'
            WHEN closing.status = 'delivered'
                AND closing.delivered_at > openings.ordered_at + INTERVAL 60 MINUTE THEN 'late'
        END AS outcome,
        openings.restaurant_id, openings.ordered_at, closing.rider_id, closing.delivered_at
    FROM openings
    LEFT JOIN (FROM steps WHERE status IN ('delivered', 'cancelled')) AS closing
        ON closing.order_id = openings.order_id AND closing.revision > openings.revision
    QUALIFY row_number() OVER (PARTITION BY openings.order_id ORDER BY closing.revision) = 1
)
SELECT * FROM matched_orders WHERE outcome IS NOT NULL
