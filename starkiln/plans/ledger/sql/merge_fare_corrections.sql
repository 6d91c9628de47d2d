WITH resent AS (
    SELECT * FROM trip_appends
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch_no DESC) = 1
)
SELECT
    ledger.* REPLACE (
        if(batch_no IS NULL, ledger.fare_amount, resent.fare_amount) AS fare_amount,
        if(batch_no IS NULL, ledger.tip_amount, resent.tip_amount) AS tip_amount,
        if(batch_no IS NULL, ledger.total_amount, resent.total_amount) AS total_amount
    ),
    batch_no AS corrected_in
FROM trip_ledger AS ledger
LEFT JOIN resent ON resent.trip_id = ledger.trip_id AND (
    resent.fare_amount IS DISTINCT FROM ledger.fare_amount
    OR resent.tip_amount IS DISTINCT FROM ledger.tip_amount
    OR resent.total_amount IS DISTINCT FROM ledger.total_amount
)
