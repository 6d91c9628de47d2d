SELECT pickup_year, pickup_month, count(*) AS row_count
FROM ${bronze_to_silver}
GROUP BY ALL
