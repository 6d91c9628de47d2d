SELECT *
FROM (FROM ${raised_ledger} UNION ALL BY NAME FROM trip_appends)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch_no DESC NULLS LAST) = 1
