SELECT turbine_id, ts, num_value FROM stored_records WHERE sensor = 'ambient_temp'
