-- Every status line, with a time if it has a valid one.
SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(date_time, '%d/%m/%Y %H:%M:%S') END AS ts
FROM status_log
