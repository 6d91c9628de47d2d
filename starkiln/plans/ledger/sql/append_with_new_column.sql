SELECT * FROM trip_ledger
UNION ALL BY NAME
SELECT * EXCLUDE (batch_no) FROM trip_appends
