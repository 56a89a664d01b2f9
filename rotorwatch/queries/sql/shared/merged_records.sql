-- The store, plus the logged records whose key it lacks.
SELECT *, false AS is_new FROM stored_records
UNION ALL
SELECT *, true FROM logged_records ANTI JOIN stored_records USING (turbine_id, sensor, ts)
