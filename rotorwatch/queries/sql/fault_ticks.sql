SELECT * FROM episode_ticks
