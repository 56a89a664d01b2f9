"""Tables owned by a single streaming query, where load n holds the output of batch n.

After a crash Spark retries the last batch. The retry reads only earlier loads, so it sees the same
state as the first attempt, and it skips the write if its load already exists. A job can therefore
update several tables in one batch with exactly-once semantics.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators.rows import keep_last
from rotorwatch.sources.tables import LOAD_ID, TableLayout, Table, TimeFilter

IS_RETIRED = "is_retired"
BATCHES_PER_COMPACTION = 100


class BatchTable(Table):
    """A table to which every batch appends one load, which may be empty."""

    def before(self, batch_id: int, during: TimeFilter | None = None) -> DataFrame:
        """Return a snapshot of the table as of the start of batch `batch_id`."""
        return self._content(
            self.create().read_loads(during).where(F.col(LOAD_ID) < batch_id)
        )

    def read(self, during: TimeFilter | None = None) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._content(self.read_loads(during))

    def write_batch(
        self, batch_id: int, df: DataFrame, during: TimeFilter | None = None
    ) -> bool:
        """Write a batch idempotently. Return False if an earlier attempt already wrote it."""
        expected_id = self.next_load()
        if batch_id == expected_id:
            self.append(df, batch_id, during)
        elif batch_id != expected_id - 1:
            raise RuntimeError(
                f"{self.folder.path} expects batch {expected_id}, not {batch_id}: "
                "it does not belong to this progress folder"
            )
        return batch_id == expected_id

    def admit(self, batch_id: int, df: DataFrame, during: TimeFilter) -> DataFrame:
        """Insert the rows of `df` whose key is not yet in the table, and return them as written."""
        key_columns = list(self.layout.key)
        self.write_batch(
            batch_id,
            df.join(self.before(batch_id, during), key_columns, "left_anti"),
            during,
        )
        return self.read_load(batch_id)

    def compact(self) -> None:
        """Compact all loads into one, except the latest, whose batch may still be retried."""
        latest_id = self.next_load() - 1
        if latest_id > 0:
            self.replace_loads(
                {
                    latest_id - 1: self.before(latest_id),
                    latest_id: self.read_load(latest_id),
                }
            )

    def _content(self, loads: DataFrame) -> DataFrame:
        return loads.drop(LOAD_ID)


class RevisedTable(BatchTable):
    """A merge-on-read table: batches append row versions, and reads return the latest per key.

    A row with `is_retired` set is a tombstone that deletes its key. A key's timestamp must never
    decrease, so that reading only recent days cannot return a stale version.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        super().__init__(
            spark,
            path,
            replace(layout, schema=f"{layout.schema}, {IS_RETIRED} boolean"),
        )

    def write_batch(
        self, batch_id: int, df: DataFrame, during: TimeFilter | None = None
    ) -> bool:
        """Write a batch of upserts and tombstones.

        A table without a time column is always read in full, so it is compacted periodically.
        """
        was_written = super().write_batch(batch_id, df, during)
        if self.layout.time is None and batch_id % BATCHES_PER_COMPACTION == 0:
            self.compact()
        return was_written

    def _content(self, loads: DataFrame) -> DataFrame:
        # Repartition first: a key's versions are in different files. Deduplicating before the shuffle
        # would make each task sort its entire input, many millions of rows if they compress well.
        key_columns = self.layout.key
        latest_rows = keep_last(loads.repartition(*key_columns), key_columns, [LOAD_ID])
        return latest_rows.where(~F.col(IS_RETIRED)).drop(LOAD_ID, IS_RETIRED)

    def _write(self, df: DataFrame, path: str) -> None:
        if IS_RETIRED not in df.columns:
            df = df.withColumn(IS_RETIRED, F.lit(False))
        super()._write(df, path)
