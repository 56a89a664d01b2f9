-- The valid status lines, numbered for each turbine, with their ticks on both grids.
SELECT line_id, turbine_id, ts,
    row_number() OVER (PARTITION BY turbine_id ORDER BY line_id) - 1 AS status_record_id,
    main_status, sub_status, status_text,
    make_timestamp(round_even(epoch(ts) / 5, 0)::BIGINT * 5000000) AS tick_5s,
    make_timestamp(round_even(epoch(ts) / 10, 0)::BIGINT * 10000000) AS tick_10s
FROM status_lines
WHERE ts IS NOT NULL
