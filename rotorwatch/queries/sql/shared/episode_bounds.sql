-- The first and last tick of each episode.
SELECT turbine_id, episode_id, min(tick) AS start_ts, max(tick) AS end_ts, count(*) AS ticks
FROM episode_ticks
GROUP BY ALL
