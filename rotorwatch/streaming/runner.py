"""Helpers for reading a landing folder as a stream and running `foreachBatch` queries."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import pairwise
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.session import stored
from rotorwatch.sources.folders import resolve_path

# Maximum number of log lines to process before committing progress.
LINES_PER_CHUNK = 200_000_000


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from `path` and its subfolders.

    Each batch includes all available files. An atomic delivery, such as a renamed folder, is
    therefore never split across batches, and batches follow delivery order.
    """
    resolve_path(spark, path, "stream source")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def split_into_chunks(lines: DataFrame, lines_per_step: int) -> Iterator[DataFrame]:
    """Split a backlog of log lines into chunks of bounded size, in `line_id` order.

    `maxFilesPerTrigger` would not work: it selects files by age, which may differ from line order.
    """
    num_chunks = ceil(lines.count() / lines_per_step)
    if num_chunks <= 1:
        yield lines
        return
    lines = stored(lines.withColumn("_position", F.col("line_id").cast("double")))
    boundaries = lines.approxQuantile(
        "_position", [n / num_chunks for n in range(1, num_chunks)], 0.01 / num_chunks
    )
    for lower, upper in pairwise([-inf, *boundaries, inf]):
        position = F.col("_position")
        yield lines.where((position > lower) & (position <= upper)).drop("_position")


def ticks(spark: SparkSession) -> DataFrame:
    """Return a heartbeat stream with one batch per trigger, for jobs that poll their own input."""
    reader = spark.readStream.format("rate-micro-batch")
    return reader.options(rowsPerBatch=1, numPartitions=1).load()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    progress_path: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each batch and its id. The last batch is retried after a crash."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{progress_path}/checkpoint")
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    interval_ms = every // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()
