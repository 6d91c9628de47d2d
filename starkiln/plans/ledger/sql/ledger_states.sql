-- Each trip's first state and every later one that differs from the state before it.
SELECT trip_id, batch_no, state, lag(state) OVER in_order AS earlier
FROM (
    SELECT trip_id, batch_no, struct_pack(*COLUMNS(* EXCLUDE (trip_id, batch_no))) AS state
    FROM (FROM trip_ledger UNION BY NAME FROM trip_appends)
)
WINDOW in_order AS (PARTITION BY trip_id ORDER BY batch_no NULLS FIRST)
QUALIFY state IS DISTINCT FROM earlier
