"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a queue of its documents' tokens, with documents in a seeded random order. Deficit
round-robin decides how many tokens each queue contributes to each window. Unspent credit carries
over as the queue's deficit, so even a source allotted less than a token per window gets its share.

Tasks run independently. Each partition of windows first fast-forwards through all earlier rounds,
which reproduces the exact deficits at the end of the previous partition. Documents and windows are
joined on positions only, so the token ids are shuffled just once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorwatch.llm.texts import Batches
from rotorwatch.llm.token_ids import ID_BYTES, tokenize_documents
from rotorwatch.operators.joins import broadcast_if_small
from rotorwatch.session import get_parallelism, create_small_dataframe, stored

SEQUENCE_TOKENS = 4096
MAX_QUEUES = 256

_DOCUMENTS_PER_BUCKET = 100_000
_WINDOW_BATCH_SIZE = 1_000
_SHARE_SCALE = 1 << 48


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    most_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split documents into pieces that fill numbered sequences. Requires a `source` column.

    Returns one row per piece with `doc_id`, `source`, `start` within the document, `length`, `ids`
    (encoded by `tokenize_documents`), `doc_tokens`, `sequence_id` and `offset` within the sequence.
    Every token, including the `eos_id` appended to each text, belongs to exactly one piece, and all
    sequences except the last are full.

    `shares` maps sources to their fraction of each window. Unlisted sources split the remainder by
    token count, so without `shares` every window matches the corpus distribution. When a source is
    exhausted, its share is redistributed proportionally. In addition to the listed sources, the
    `most_queues` largest get a dedicated queue and the rest share an overflow queue.

    A null source is treated as a separate source, and an empty text yields only `eos_id`. Duplicate
    rows and rows with a null id are packed too. The result is independent of input partitioning.
    """
    shares = dict(shares or {})
    if sequence_tokens < 1:
        raise ValueError("a sequence holds at least one token")
    if any(share < 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must not be negative, nor add up to more than 1")

    tokenized = stored(
        tokenize_documents(docs, tokenizer_path, eos_id).withColumns(
            {
                "doc_tokens": (F.length("ids") / ID_BYTES).cast("long"),
                "place": F.xxhash64("doc_id", "source", "ids", F.lit(seed)),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    mixture = _compute_mixture(tokenized, shares, most_queues)
    queued_docs = _assign_queue_positions(tokenized.drop("ids"), mixture)
    turns = _schedule_window_turns(docs.sparkSession, mixture, sequence_tokens)
    splits = _compute_document_splits(queued_docs, turns, sequence_tokens)

    pieces = tokenized.join(splits.hint("shuffle_hash"), "row").select(
        "*", F.inline("cuts")
    )
    first_byte = F.col("start") * ID_BYTES + 1
    ids = F.substring(
        "ids", first_byte.cast("int"), (F.col("length") * ID_BYTES).cast("int")
    )
    return pieces.withColumn("ids", ids).select(
        "doc_id",
        "source",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `piece_offsets` and padded `ids`.

    A sequence is padded to `sequence_tokens` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_len = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_len.cast("int")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.concat(ids, F.unhex(padding)).alias("ids"),
    )


class DeficitRoundRobin:
    """Scheduler in which each turn adds a queue's quantum to its deficit and spends it on tokens.

    A token costs the largest quantum, which keeps every queue within a few tokens of its share.
    """

    def __init__(self, queue_sizes: Sequence[int], quanta: Sequence[int]) -> None:
        self.waiting = list(queue_sizes)
        self.deficits = [0] * len(queue_sizes)
        self._quanta = quanta
        self._cost = max(quanta)
        self._next = 0

    def serve(self, budget: int) -> list[int]:
        """Dequeue `budget` tokens, or all that remain, and return the count from each queue."""
        initial_sizes = list(self.waiting)
        budget = min(budget, sum(initial_sizes))
        rounds = self._rounds_short_of(budget)
        budget -= sum(
            self._take_turns(queue, rounds) for queue in range(len(initial_sizes))
        )
        while budget:
            budget -= self._take_turns(self._next, 1)
            self._next = (self._next + 1) % len(initial_sizes)
        return [before - after for before, after in zip(initial_sizes, self.waiting)]

    def _take_turns(self, queue: int, turns: int) -> int:
        credit = self.deficits[queue] + turns * self._quanta[queue]
        served = min(self.waiting[queue], credit // self._cost)
        self.waiting[queue] -= served
        self.deficits[queue] = (
            credit - served * self._cost if self.waiting[queue] else 0
        )
        return served

    def _rounds_short_of(self, budget: int) -> int:
        """Return the maximum number of full rounds that serve fewer than `budget` tokens."""
        active = [
            queue
            for queue in zip(self.waiting, self.deficits, self._quanta)
            if queue[0]
        ]
        if not budget:
            return 0
        cost, (_, deficits, quanta) = self._cost, zip(*active)

        def is_under_budget(rounds: int) -> bool:
            served = [
                min(size, (deficit + rounds * q) // cost) for size, deficit, q in active
            ]
            return sum(served) < budget

        # Exponential search from a lower bound that accrues too little credit for `budget` tokens.
        # The answer is usually close to this bound.
        rounds, step = max(0, (budget * cost - sum(deficits) - 1) // sum(quanta)), 1
        while is_under_budget(rounds + step):
            rounds, step = rounds + step, 2 * step
        while step := step // 2:
            if is_under_budget(rounds + step):
                rounds += step
        return rounds


@dataclass(frozen=True)
class _Mixture:
    """Per-queue token counts and quanta. The last queue holds every source not in `sources`."""

    sources: list[str | None]
    tokens: list[int]
    quanta: list[int]
    documents: int


def _compute_mixture(
    tokenized: DataFrame, shares: dict[str, float], most_queues: int
) -> _Mixture:
    num_docs, total_tokens = tokenized.agg(F.count("*"), F.sum("doc_tokens")).first()
    has_share = F.coalesce(F.col("source").isin(list(shares)), F.lit(False))
    top_sources = (
        tokenized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(has_share.desc(), F.desc("tokens"), "source")
        .limit(len(shares) + most_queues)
        .collect()
    )
    sources = [row.source for row in top_sources]
    tokens = [row.tokens for row in top_sources]
    tokens.append((total_tokens or 0) - sum(tokens))

    explicit_shares = [*(shares.get(source) for source in sources), None]
    remaining_share = 1 - sum(share for share in explicit_shares if share is not None)
    remaining_tokens = sum(
        count for count, share in zip(tokens, explicit_shares) if share is None
    )
    target_shares = [
        remaining_share * count / max(remaining_tokens, 1) if share is None else share
        for count, share in zip(tokens, explicit_shares)
    ]
    quanta = [max(1, round(target * _SHARE_SCALE)) for target in target_shares]
    return _Mixture(sources, tokens, quanta, num_docs)


def _assign_queue_positions(docs: DataFrame, mixture: _Mixture) -> DataFrame:
    """Assign each document a `queue` and `doc_start`, its token offset within that queue.

    Queues are bucketed by ranges of the random sort key, which spreads the cumulative sum for a
    large source across many tasks.
    """
    spark = docs.sparkSession
    queue_ids = create_small_dataframe(
        spark, list(enumerate(mixture.sources)), "queue long, name string"
    )
    num_buckets = max(
        get_parallelism(spark), ceil(mixture.documents / _DOCUMENTS_PER_BUCKET)
    )
    queued_docs = docs.join(
        F.broadcast(queue_ids), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    queued_docs = queued_docs.withColumns(
        {
            "queue": F.coalesce("queue", F.lit(len(mixture.sources))),
            "stretch": F.shiftright("place", 64 - num_buckets.bit_length()),
        }
    )

    def sum_preceding_tokens(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("doc_tokens").over(window_spec) - F.col("doc_tokens")

    bucket_key = ["queue", "stretch"]
    bucket_offsets = stored(
        queued_docs.groupBy(*bucket_key)
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .select(
            *bucket_key,
            sum_preceding_tokens(["queue"], ["stretch"]).alias("stretch_start"),
        )
    )
    doc_start = F.col("stretch_start") + sum_preceding_tokens(
        bucket_key, ["place", "doc_id", "row"]
    )
    return queued_docs.join(broadcast_if_small(bucket_offsets), bucket_key).select(
        "row", "queue", "doc_tokens", doc_start.alias("doc_start")
    )


def _schedule_window_turns(
    spark: SparkSession, mixture: _Mixture, sequence_tokens: int
) -> DataFrame:
    """Return the token range each queue contributes to each window, and its offset in the window."""

    def schedule_partition(batches: Batches) -> Batches:
        scheduler = None
        for batch in batches:
            window_ids = batch["id"].to_numpy()
            if scheduler is None:
                scheduler = DeficitRoundRobin(mixture.tokens, mixture.quanta)
                scheduler.serve(int(window_ids[0]) * sequence_tokens)
            for chunk in np.array_split(
                window_ids, ceil(len(window_ids) / _WINDOW_BATCH_SIZE)
            ):
                queue_offsets = np.subtract(mixture.tokens, scheduler.waiting)
                served = np.array([scheduler.serve(sequence_tokens) for _ in chunk])
                window, queue = np.nonzero(served)
                turns = {
                    "sequence_id": chunk[window],
                    "queue": queue,
                    "turn_start": (queue_offsets + served.cumsum(axis=0) - served)[
                        window, queue
                    ],
                    "turn_tokens": served[window, queue],
                    "turn_offset": (served.cumsum(axis=1) - served)[window, queue],
                }
                yield pa.record_batch(turns)

    num_windows = -(-sum(mixture.tokens) // sequence_tokens)
    num_tasks = min(get_parallelism(spark), num_windows // _WINDOW_BATCH_SIZE + 1)
    schema = "sequence_id long, queue long, turn_start long, turn_tokens long, turn_offset long"
    return spark.range(num_windows, numPartitions=num_tasks).mapInArrow(
        schedule_partition, schema
    )


def _compute_document_splits(
    queued_docs: DataFrame, turns: DataFrame, block_size: int
) -> DataFrame:
    """Intersect documents with turns and collect each document's pieces into `cuts`.

    Both are token ranges within a queue, so this is a range join keyed on the queue and the block
    in which a piece starts.
    """

    def block_index(position: Column) -> Column:
        return F.call_function("div", position, F.lit(block_size))

    def explode_blocks(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.withColumn(
            "block", F.explode(F.sequence(block_index(start), block_index(end - 1)))
        )

    doc_start = F.col("doc_start")
    turn_start = F.col("turn_start")
    doc_end = doc_start + F.col("doc_tokens")
    turn_end = turn_start + F.col("turn_tokens")
    start = F.greatest(doc_start, turn_start)
    end = F.least(doc_end, turn_end)
    split = F.struct(
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (F.col("turn_offset") + start - turn_start).alias("offset"),
    )
    # Force a sort-merge join. Spark underestimates `turns` as one row per window and would
    # otherwise broadcast it without checking its actual size.
    return (
        explode_blocks(queued_docs, doc_start, doc_end)
        .join(
            explode_blocks(turns, turn_start, turn_end).hint("merge"),
            ["queue", "block"],
        )
        .where((start < end) & (block_index(start) == F.col("block")))
        .groupBy("row")
        .agg(F.collect_list(split).alias("cuts"))
    )
