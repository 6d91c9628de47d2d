WITH records AS (
    SELECT
        line_no,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4,}') AS well_formed,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        if(well_formed AND regexp_full_match(fields[1], '[0-9]{1,9}'), fields[1], NULL)::BIGINT AS id
    FROM zone_file_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_file_lines) AND trim(line_text, ' ') <> ''
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY id) THEN 'repeated_id'
            ELSE 'loaded'
        END AS status
    FROM records
)
SELECT
    line_no,
    status,
    if(status = 'loaded', id, NULL) AS location_id,
    if(status = 'loaded', fields[2], NULL) AS borough,
    if(status = 'loaded', fields[3], NULL) AS zone_name,
    if(status = 'loaded', fields[4], NULL) AS service_zone
FROM judged
