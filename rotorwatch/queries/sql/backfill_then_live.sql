SELECT turbine_id, sensor, if(ts <= TIMESTAMP '2015-01-01', 'backfill', 'live') AS phase,
    count(*) AS records, count(*) - count(num_value) - count(text_value) AS missing,
    min(ts) AS first_ts, max(ts) AS last_ts, sum(num_value) AS value_sum
FROM logged_records
GROUP BY ALL
