SELECT row_number() OVER (ORDER BY min(line_id)) - 1 AS flag_no, 'Fault_' || fault AS flag_name,
    fault
FROM valid_faults
GROUP BY fault
