SELECT row_number() OVER (ORDER BY first_line_id) - 1 AS first_seen_no, *
FROM (
    SELECT nullif(status_text, '') AS status_text, min(line_id) AS first_line_id,
        count(*) AS messages
    FROM valid_statuses
    GROUP BY 1
)
