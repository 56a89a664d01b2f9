WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY fault) AS episodes
    FROM (
        SELECT DISTINCT turbine_id, episode_id, fault
        FROM valid_faults JOIN episode_ticks USING (turbine_id, tick)
    )
)
SELECT a.fault, b.fault AS other_fault, count(*) AS shared_episodes, a.episodes,
    count(*) / a.episodes AS share
FROM codes a JOIN codes b USING (turbine_id, episode_id)
WHERE a.fault <> b.fault
GROUP BY a.fault, b.fault, a.episodes
