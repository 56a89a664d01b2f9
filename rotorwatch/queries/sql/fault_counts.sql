SELECT fault, count(*) AS messages, count(DISTINCT turbine_id) AS turbines,
    row_number() OVER (ORDER BY count(*) DESC, min(line_id)) AS count_rank,
    row_number() OVER (ORDER BY min(line_id)) - 1 AS first_seen_no
FROM valid_faults
GROUP BY fault
