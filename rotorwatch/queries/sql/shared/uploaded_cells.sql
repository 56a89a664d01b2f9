-- The cells of the uploads' accepted lines.
SELECT *, cell IN ('', 'NaN') AS is_missing, regexp_full_match(cell, '-?\d+(\.\d+)?') AS is_number
FROM (
    SELECT file_id, turbine_id, line_no, ts, unnest(sensors) AS sensor, unnest(cells) AS cell
    FROM (
        SELECT *, string_split(line, ',') AS cells, try_strptime(cells[1], '%m/%d/%Y %H:%M') AS ts
        FROM (
            SELECT file_id, turbine_id, sensors,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM accepted_files
        )
    )
    WHERE len(cells) = len(sensors) AND ts IS NOT NULL
        AND regexp_full_match(cells[1], '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
)
