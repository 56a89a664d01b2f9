SELECT sensor, training_records, later_records,
    max(abs(trained / nullif(training_records, 0) - later / nullif(later_records, 0))) AS distance
FROM (
    SELECT sensor,
        count(*) FILTER (NOT is_later) OVER (PARTITION BY sensor ORDER BY num_value) AS trained,
        count(*) FILTER (is_later) OVER (PARTITION BY sensor ORDER BY num_value) AS later,
        count(*) FILTER (NOT is_later) OVER (PARTITION BY sensor) AS training_records,
        count(*) FILTER (is_later) OVER (PARTITION BY sensor) AS later_records
    FROM (SELECT *, ts > TIMESTAMP '2015-01-01' AS is_later FROM feature_records)
    WHERE num_value IS NOT NULL AND ts >= TIMESTAMP '2014-05-01'
)
GROUP BY ALL
