SELECT turbine_id, epoch_ns(tick_5s) AS tick_ns, line_id,
    ((main_status % 256 + 384) % 256 - 128)::INTEGER AS main_status_8,
    ((sub_status % 256 + 384) % 256 - 128)::INTEGER AS sub_status_8,
    ((status_record_id + 128) % 256 - 128)::INTEGER AS record_id_8,
    (main_status, sub_status, status_record_id)
        IS DISTINCT FROM (main_status_8, sub_status_8, record_id_8) AS wrapped
FROM valid_statuses
QUALIFY line_id = max(line_id) OVER (PARTITION BY turbine_id, tick_5s)
