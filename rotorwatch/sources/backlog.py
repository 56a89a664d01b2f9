"""Incrementally track the turbine-days that may contain unscored readings.

Each scoring run saves a state snapshot next to its predictions: each turbine's days from its latest
prediction onward, and the number of store loads processed. The next run reads that snapshot plus
any loads since added to either table. The snapshot is only an optimization. If it is missing, or a
table has been recreated, the run falls back to a full scan and produces the same result.
"""

import hashlib
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.times import time_literal
from rotorwatch.schema import CLOCK_SENSOR, TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.sources.store import PredictionTable, SensorStore

# Latest daily timestamps of the anchor (the model's first sensor), logger clock and predictions.
_WATERMARK_COLUMNS = ("anchored_until", "clocked_until", "scored_until")
_DAY_SUMMARY_SCHEMA = f"{TURBINE_ID} bigint, day date, " + ", ".join(
    f"{name} timestamp_ntz" for name in _WATERMARK_COLUMNS
)


class Backlog:
    """Scoring backlog. `days` has one row per turbine and open day, with the turbine's watermarks.

    `mark` is the timestamp of its latest prediction, and `clock` that of its latest logger record.
    Jobs that select readings differently pass a different `rules_key` to keep separate state.
    """

    def __init__(
        self,
        store: SensorStore,
        predictions: PredictionTable,
        anchor_sensor: str,
        rules_key: str,
    ) -> None:
        self._predictions = predictions
        version = store.folder.newest_version()
        # Plain Parquet has no load IDs, so it cannot be read incrementally.
        self._store_loads = store.next_load() if version else None
        state_key = repr((version and version.uri, anchor_sensor, rules_key)).encode()
        self._note_prefix = f"_backlog-{hashlib.sha256(state_key).hexdigest()[:16]}-"

        if snapshot := version and self._newest_note():
            load, name = snapshot
            records = store.read_load(
                *range(int(name.rpartition("-")[2]), self._store_loads)
            )
            scored = predictions.read_load(*range(load + 1, predictions.next_load()))
            path = f"{predictions.load_folder(load).path}/{name}/days"
            saved_state = [store.spark.read.schema(_DAY_SUMMARY_SCHEMA).parquet(path)]
        else:
            records = store.read()
            scored = predictions.read()
            saved_state = []

        sensor = F.col("sensor")
        sensor_times = records.where(sensor.isin(anchor_sensor, CLOCK_SENSOR)).select(
            TURBINE_ID,
            F.to_date("ts").alias("day"),
            F.when(sensor == anchor_sensor, F.col("ts")).alias("anchored_until"),
            F.when(sensor == CLOCK_SENSOR, F.col("ts")).alias("clocked_until"),
        )
        self.days = materialize(
            _merged(sensor_times, _scored_times(scored), *saved_state)
        )

    def note(self, load: int) -> None:
        """Save a snapshot for the next run. Call after committing the predictions as `load`."""
        if self._store_loads is None:
            return
        days = _merged(self.days, _scored_times(self._predictions.read_load(load)))
        is_open = F.col("day") >= F.to_date(
            F.coalesce("mark", time_literal(datetime.min))
        )
        is_scored = F.col("anchored_until") <= F.col("mark")
        pending_ts = F.when(is_scored, None).otherwise(F.col("anchored_until"))
        days = (
            days.where(is_open)
            .withColumn("anchored_until", pending_ts)
            .drop("mark", "clock")
        )
        name = f"{self._note_prefix}{self._store_loads}"
        with self._predictions.load_folder(load).adding(name) as staging:
            days.write.parquet(f"{staging}/days")

    def _newest_note(self) -> tuple[int, str] | None:
        for load in reversed(range(self._predictions.next_load())):
            if name := self._predictions.load_folder(load).last_name(
                f"{self._note_prefix}*"
            ):
                return load, name
        return None


def _scored_times(predictions: DataFrame) -> DataFrame:
    day = F.to_date("ts").alias("day")
    return predictions.select(TURBINE_ID, day, F.col("ts").alias("scored_until"))


def _merged(*dfs: DataFrame) -> DataFrame:
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    days = union_df.groupBy(TURBINE_ID, "day").agg(
        *(F.max(name).alias(name) for name in _WATERMARK_COLUMNS)
    )
    window = Window.partitionBy(TURBINE_ID)
    return days.withColumns(
        {
            "mark": F.max("scored_until").over(window),
            "clock": F.max("clocked_until").over(window),
        }
    )
