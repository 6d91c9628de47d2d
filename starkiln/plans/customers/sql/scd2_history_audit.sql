WITH placed AS (
    SELECT
        *,
        max(end_date) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
        lead(surrogate_key) OVER in_order IS NULL AS is_last,
        count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows
    FROM customer_history
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, end_date, surrogate_key)
),
found AS (
    SELECT
        surrogate_key,
        unnest([
            if(end_date < start_date, 'negative_length', NULL),
            if(start_date > reach, 'gap', NULL),
            if(start_date < reach, 'overlap', NULL),
            if(is_current <> (end_date = DATE '9999-12-31'), 'flag_mismatch', NULL),
            if(is_current AND current_rows > 1, 'several_current', NULL),
            if(is_last AND current_rows = 0, 'no_current', NULL)
        ]) AS problem,
        customer_id
    FROM placed
)
SELECT * FROM found WHERE problem IS NOT NULL
