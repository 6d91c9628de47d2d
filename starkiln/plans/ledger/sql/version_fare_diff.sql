SELECT
    trip_id,
    original.vendor_id,
    original.fare_amount AS original_fare,
    raised.fare_amount AS current_fare,
    round(try_cast(current_fare - original_fare AS DECIMAL(38, 6)), 2)::DOUBLE AS difference
FROM trip_ledger AS original
JOIN ${raised_ledger} AS raised USING (trip_id)
