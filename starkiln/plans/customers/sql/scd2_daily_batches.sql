WITH daily AS (SELECT *, [city, department] AS state FROM ${daily_staged_records}),
stored AS (SELECT *, [city, department] AS state FROM customer_history),
ordered AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY batch_date) AS earlier FROM daily
),
opened AS (
    SELECT
        (SELECT coalesce(max(surrogate_key), 0) FROM stored)
            + rank() OVER (ORDER BY batch_date, customer_id) AS surrogate_key,
        customer_id, customer_name, city, department,
        batch_date AS start_date, DATE '9999-12-31' AS end_date, true AS is_current,
        state, batch_date AS known_since
    FROM ordered
    WHERE state IS DISTINCT FROM earlier AND NOT EXISTS (
        FROM stored
        WHERE earlier IS NULL AND stored.customer_id = ordered.customer_id AND stored.is_current
            AND stored.state IS NOT DISTINCT FROM ordered.state
    )
),
dated AS (
    SELECT
        *,
        (
            SELECT min(batch_date)
            FROM daily
            WHERE is_current AND daily.customer_id = versions.customer_id
                AND daily.state IS DISTINCT FROM versions.state
                AND (known_since IS NULL OR batch_date > known_since)
        ) AS closed_on
    FROM (FROM stored UNION ALL BY NAME FROM opened) AS versions
)
SELECT
    surrogate_key, customer_id, customer_name, city, department, start_date,
    coalesce(closed_on, end_date) AS end_date,
    is_current AND closed_on IS NULL AS is_current
FROM dated
