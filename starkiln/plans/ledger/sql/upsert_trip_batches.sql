SELECT trip_id, unnest(latest), last_batch, times_replaced
FROM (
    SELECT
        trip_id,
        last(state ORDER BY batch_no NULLS FIRST) AS latest,
        max(batch_no) AS last_batch,
        (count(*) - 1)::INT AS times_replaced
    FROM ${ledger_states}
    GROUP BY 1
)
