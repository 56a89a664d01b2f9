SELECT turbine_id, tick,
    list_transform(all_codes, lambda code: list_contains(codes, code)::INTEGER) AS flags
FROM (SELECT turbine_id, tick, list(fault) AS codes FROM valid_faults GROUP BY ALL), (
    SELECT list(fault ORDER BY first_line) AS all_codes
    FROM (SELECT fault, min(line_id) AS first_line FROM valid_faults GROUP BY ALL)
)
