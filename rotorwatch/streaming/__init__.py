"""Streaming entry points. Each starts a query on a landing folder of Parquet files.

`progress_path` holds a job's checkpoint and state. Restarting with the same path resumes the job
without losing or duplicating rows. `every` is the trigger interval. With `None` the job processes
all available data and stops.

Late rows are never dropped, so state cannot be evicted by a watermark. State that grows over time
is therefore kept in tables, from which a batch reads only the affected days, rather than in Spark's
state store, which would have to hold the full history.
"""
