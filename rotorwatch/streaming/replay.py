"""Replay an archived table through a streaming job to rebuild its output or to test it."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions import ColumnOrName, as_column
from rotorwatch.functions.values import flag
from rotorwatch.sources.folders import Folder

NUM_DELIVERIES = 3


def deliver(
    archive: DataFrame,
    order_by: ColumnOrName,
    landing_path: str,
    num_deliveries: int = NUM_DELIVERIES,
) -> Iterator[int]:
    """Write the rows unchanged to a landing folder, yielding the index after each delivery.

    Deliveries are of roughly equal size and ordered by the numeric `order_by` column.
    """
    sort_key = as_column(order_by).cast("double")
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = archive.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    delivery_index = sum(
        (flag(sort_key > boundary) for boundary in boundaries), F.lit(0)
    )
    landing_folder = Folder(archive.sparkSession, landing_path)
    for index in range(num_deliveries):
        # A single write partitioned by delivery would make every task sort its entire input.
        with landing_folder.adding(f"delivery={index}") as staging_path:
            archive.where(delivery_index == index).write.parquet(staging_path)
        yield index


def replay(
    archive: DataFrame,
    order_by: ColumnOrName,
    landing_path: str,
    start_job: Callable[[], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay an archive, resuming the job and running it to completion after each delivery."""
    for _ in deliver(archive, order_by, landing_path, num_deliveries):
        start_job().awaitTermination()
