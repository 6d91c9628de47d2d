WITH counted AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(signed) AS amount,
        count(*) FILTER (signed < 0) AS refunds,
        count(*) FILTER (signed > 0) AS charges
    FROM (SELECT *, try_cast(total_amount::VARCHAR AS DECIMAL(15, 2)) AS signed FROM taxi_trips)
    GROUP BY ALL
)
SELECT *, least(refunds, charges) AS matched, refunds - least(refunds, charges) AS unmatched_refunds
FROM counted
WHERE refunds > 0
