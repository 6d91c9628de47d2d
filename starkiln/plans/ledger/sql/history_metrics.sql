-- The ledger's history without the times of its writes.
WITH sizes AS (
    SELECT
        count(*) AS loaded,
        count(*) FILTER (vendor_id = 1) AS raised,
        (SELECT count(*) FROM trip_appends) AS appended,
        (SELECT count(*) FROM ${versioned_trip_table}) AS kept
    FROM trip_ledger
)
SELECT
    unnest([0, 1, 2, 3, 4]) AS version,
    unnest(['create', 'update', 'append', 'deduplicate', 'compact']) AS operation,
    unnest([loaded, loaded, loaded + appended, kept, kept]) AS row_count,
    unnest([9, 9, 11, 11, 11]) AS column_count,
    unnest([loaded, 0, appended, 0, 0]) AS rows_added,
    unnest([0, raised, 0, 0, 0]) AS rows_updated,
    unnest([0, 0, 0, loaded + appended - kept, 0]) AS rows_removed
FROM sizes
