-- Every telemetry line, with a time if it has a valid one.
SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
        THEN try_strptime(date_time, '%m/%d/%Y %H:%M') END AS ts
FROM scada_raw
