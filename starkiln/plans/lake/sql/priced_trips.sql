-- Labelled trips with the fare as an exact decimal and in whole cents.
SELECT
    *,
    try_cast(fare_amount::VARCHAR AS DECIMAL(30, 2)) AS exact_fare,
    (exact_fare * 100)::HUGEINT AS cents
FROM ${labelled_trips}
