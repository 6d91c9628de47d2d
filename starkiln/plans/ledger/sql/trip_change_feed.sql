WITH changes AS (SELECT * FROM ${ledger_states} WHERE batch_no IS NOT NULL)
SELECT batch_no, trip_id, if(earlier IS NULL, 'insert', 'update_after') AS change_type, unnest(state)
FROM changes
UNION ALL
SELECT batch_no, trip_id, 'update_before', unnest(earlier) FROM changes WHERE earlier IS NOT NULL
