SELECT turbine_id, sensor,
    count(*) FILTER (outcome = 'only_raw') AS only_raw,
    count(*) FILTER (outcome = 'only_store') AS only_store,
    count(*) FILTER (outcome = 'agreeing') AS agreeing,
    count(*) FILTER (outcome = 'differing') AS differing
FROM (
    SELECT turbine_id, sensor,
        CASE
            WHEN s.ts IS NULL THEN 'only_raw'
            WHEN r.ts IS NULL THEN 'only_store'
            WHEN if(
                sensor = 'control_mode',
                r.text_value IS DISTINCT FROM s.text_value,
                r.num_value IS DISTINCT FROM s.num_value
            ) THEN 'differing'
            ELSE 'agreeing'
        END AS outcome
    FROM logged_records r FULL JOIN stored_records s USING (turbine_id, sensor, ts)
)
GROUP BY ALL
