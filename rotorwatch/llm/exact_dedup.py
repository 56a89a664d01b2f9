"""Exact deduplication: group by a 128-bit hash, compare bytes, and keep the smallest id.

Texts are compared after collapsing each run of ASCII whitespace to one space. The comparison is
case-sensitive and nothing is trimmed. The grouping key includes the normalised bytes as well as
the hash, so hash collisions never merge distinct texts.

Duplicates are combined by map-side aggregation. Each task emits one text per group, regardless of
group size, and texts are shuffled only once. Everything here runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rotorwatch.llm.texts import document_id, text_or_empty
from rotorwatch.operators.joins import broadcast_if_small, join_lookup
from rotorwatch.session import stored

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

ContentHash = Callable[[Column], Column]


def find_exact_duplicates(docs: DataFrame, hash_fn: ContentHash = F.md5) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    `keep_id` is the smallest id among the `group_size` rows with the same text, and `kept` is true
    where it equals `doc_id`. Null and empty texts form one group. Duplicate rows are counted and
    returned once per occurrence. Null ids sort last, so they are kept only if every id in the group
    is null.
    """
    hashed_df = _with_content_hash(docs, hash_fn, document_id())
    groups_df = stored(_summarize_duplicate_groups(hashed_df).drop("content"))
    collisions_df = stored(
        groups_df.groupBy("hash").count().where("count > 1").select("hash")
    )

    def join_groups(df: DataFrame, summary_df: DataFrame, *join_keys: str) -> DataFrame:
        joined_df = join_lookup(
            df, summary_df, join_keys, "doc_id", row_counts="group_size"
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return joined_df.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    # The hash alone is a sufficient join key unless it maps to several distinct texts.
    if collisions_df.isEmpty():
        return join_groups(hashed_df, groups_df, "hash")
    collisions_df = broadcast_if_small(collisions_df)
    colliding_df = hashed_df.join(collisions_df, "hash", "left_semi")
    by_hash_df = join_groups(
        hashed_df, groups_df.join(collisions_df, "hash", "left_anti"), "hash"
    )
    by_bytes_df = join_groups(
        colliding_df,
        stored(_summarize_duplicate_groups(colliding_df)),
        "hash",
        "content",
    )
    return by_hash_df.unionByName(by_bytes_df)


def drop_exact_duplicates(docs: DataFrame, hash_fn: ContentHash = F.md5) -> DataFrame:
    """Keep exactly one unmodified row per text: the one that `find_exact_duplicates` marks as kept.

    Ties on id, including duplicate rows and null ids, are broken by the lowest hash of the row's
    JSON representation. Requires one scan and one shuffle.
    """
    hashed_df = _with_content_hash(
        docs, hash_fn, document_id(), F.struct("*").alias("row")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(F.to_json("row"))
    )
    return (
        _group_by_content(hashed_df)
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def _with_content_hash(
    docs: DataFrame, hash_fn: ContentHash, *columns: Column
) -> DataFrame:
    content = F.regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    return docs.select(*columns, content.alias("content")).withColumn(
        "hash", hash_fn(F.col("content"))
    )


def _group_by_content(df: DataFrame) -> GroupedData:
    return df.groupBy("hash", "content")


def _summarize_duplicate_groups(df: DataFrame) -> DataFrame:
    return (
        _group_by_content(df)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("text_sha256", F.sha2("content", 256))
    )
