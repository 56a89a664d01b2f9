-- The valid fault lines with their 10-second tick.
SELECT line_id, turbine_id, ts, fault,
    make_timestamp(round_even(epoch(ts) / 10, 0)::BIGINT * 10000000) AS tick
FROM fault_lines
WHERE ts IS NOT NULL AND fault <> ''
