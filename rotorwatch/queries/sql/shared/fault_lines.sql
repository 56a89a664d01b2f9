-- Every fault line once, with a time if it has a valid one.
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts
FROM fault_log
