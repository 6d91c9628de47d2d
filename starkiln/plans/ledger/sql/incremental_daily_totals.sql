WITH recounted AS (
    SELECT batches.batch_no, pickup_date, vendor_id, fare_amount
    FROM (SELECT DISTINCT batch_no FROM trip_appends) AS batches
    JOIN (FROM trip_ledger UNION ALL BY NAME FROM trip_appends) AS sent
        ON sent.batch_no IS NULL OR sent.batch_no <= batches.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY batches.batch_no, trip_id ORDER BY sent.batch_no DESC NULLS LAST
    ) = 1
)
SELECT
    batch_no,
    pickup_date,
    vendor_id,
    count(*) AS trips,
    coalesce(sum(try_cast(fare_amount::VARCHAR AS DECIMAL(30, 2))), 0)::DOUBLE AS fare_total
FROM recounted
GROUP BY ALL
