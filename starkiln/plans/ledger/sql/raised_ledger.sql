-- The ledger after vendor 1's fares and totals went up by a tenth.
SELECT * REPLACE (
    if(vendor_id = 1, fare_amount * 1.1::DOUBLE, fare_amount) AS fare_amount,
    if(vendor_id = 1, total_amount * 1.1::DOUBLE, total_amount) AS total_amount
)
FROM trip_ledger
