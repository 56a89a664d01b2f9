"""Detect licence text using MinHash LSH for candidate retrieval and containment for verification.

A template matches if a passage of the text contains enough of its three-word shingles. Each
template is split into more *chunks* than the number of shingles allowed to be missing, so a
matching passage contains at least one complete chunk. The text is split into sliding windows with
enough overlap for one of them to contain that entire chunk. This puts a lower bound on the Jaccard
similarity of the window and the chunk, and the LSH bands are chosen so that such a pair collides
with the required probability.

Full texts are never shuffled: windows are joined map-side against a broadcast index, and only the
passages around hits are passed downstream. All processing runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from rotorwatch.llm.texts import (
    document_id,
    map_shingles,
    tokenize_words,
    text_or_empty,
)
from rotorwatch.operators.joins import join_lookup
from rotorwatch.session import create_small_dataframe, stored

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
CHUNK_SHINGLES = 4
# Templates are indexed in batches of at most this many characters to bound the broadcast size.
TEMPLATE_CHARS_PER_PASS = 200_000

_WINDOW_STEP = WINDOW_SHINGLES - CHUNK_SHINGLES + 1
_MAX_BAND_ROWS = 2
_MAX_HASHES = 64
_HASH_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: the number of bands and the MinHash rows per band."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(chunk_shingles: int, probability: float) -> Banding:
    """Choose a banding where a chunk and its enclosing window collide with the given probability.

    Prefers the most selective banding within the hash budget, falling back to one row per band.
    """
    similarity = chunk_shingles / WINDOW_SHINGLES
    candidates = [
        Banding(
            math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows))), rows
        )
        for rows in range(_MAX_BAND_ROWS, 0, -1)
    ]
    return next(
        (b for b in candidates if b.bands * b.rows <= _MAX_HASHES), candidates[-1]
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Return `doc_id`, its sorted `licenses` and their `matches` for every input row.

    Each match has the `license`, the `template` index, the `containment` (fraction of the
    template's shingles found in the best passage) and the approximate starting `word` offset.
    Matching ignores case, punctuation and line breaks. Overlapping matches from the same family are
    resolved by highest containment, then longest template; ties are all kept. Texts with no match,
    including empty ones, get empty arrays. Duplicate rows and rows with a null id are preserved.
    """
    if (
        not templates
        or not 0 < min_containment <= 1
        or not 0 < collision_probability < 1
    ):
        raise ValueError(
            "a scan needs templates, a containment in (0, 1] and a chance in (0, 1)"
        )
    # The text hash distinguishes rows with the same id, and the struct makes the join null-safe.
    join_key = F.struct(document_id(), F.xxhash64(text_or_empty()).alias("text_hash"))
    texts = docs.select(
        join_key.alias("key"), tokenize_words(text_or_empty()).alias("words")
    )
    batch_results = (
        _verify_candidates(
            _retrieve_candidates(texts, batch, min_containment, collision_probability),
            batch,
        )
        for batch in _template_batches(docs.sparkSession, templates)
    )
    verified = reduce(DataFrame.unionByName, batch_results).where(
        F.col("containment") >= min_containment
    )

    doc_keys = texts.select("key", F.spark_partition_id().alias("task"))
    matches = F.coalesce("matches", F.array())
    return join_lookup(
        doc_keys, stored(_select_best_matches(verified)), ["key"], "task", "left"
    ).select(
        "key.doc_id",
        F.array_distinct(matches["license"]).alias("licenses"),
        matches.alias("matches"),
    )


def _template_batches(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> Iterator[DataFrame]:
    batches, remaining_chars = [], 0
    for template_id, template in enumerate(templates):
        if len(template.text) > TEMPLATE_CHARS_PER_PASS:
            raise ValueError(
                f"a template of {template.license} is too long; give it in parts"
            )
        if len(template.text) >= remaining_chars:
            batches.append([])
            remaining_chars = TEMPLATE_CHARS_PER_PASS
        batches[-1].append((template_id, *template))
        remaining_chars -= len(template.text)
    for batch in batches:
        batch_df = create_small_dataframe(
            spark, batch, "template int, license string, family string, text string"
        )
        tokenized = batch_df.withColumn("words", tokenize_words(F.col("text"))).drop(
            "text"
        )
        if too_short := tokenized.where(F.size("words") < SHINGLE_WORDS).first():
            raise ValueError(
                f"a template of {too_short.license} has under {SHINGLE_WORDS} words"
            )
        yield tokenized


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, min_containment: float, probability: float
) -> DataFrame:
    """Return the distinct candidate passages for each text and template with an LSH collision."""
    bands_by_size = [
        _generate_band_multipliers(choose_banding(size + 1, probability))
        for size in range(CHUNK_SHINGLES)
    ]
    all_bands = sorted(set().union(*bands_by_size))
    window_starts = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.lit(_WINDOW_STEP)
    )
    hits = (
        texts.withColumn("hashes", _shingle_hashes())
        .withColumn("start", F.explode(window_starts))
        .withColumn("band", F.explode(_bands_literal(all_bands)))
        .withColumn("bucket", _band_bucket(WINDOW_SHINGLES))
        .join(
            F.broadcast(_build_chunk_index(templates, bands_by_size, min_containment)),
            "bucket",
        )
        .select("key", "words", "start", F.inline("chunks"))
    )
    # Rounding the offset deduplicates most hits on the same occurrence before verification.
    word_offset = (
        F.floor((F.col("start") - F.col("offset")) / WINDOW_SHINGLES) + 1
    ) * WINDOW_SHINGLES
    padding = F.floor(F.col("span") / 4) + WINDOW_SHINGLES
    passage = F.slice(
        "words",
        F.greatest(word_offset - padding, F.lit(0)) + 1,
        F.col("span") + 2 * padding,
    )
    return hits.groupBy("key", "template", word_offset.alias("word")).agg(
        F.first(passage).alias("passage")
    )


def _build_chunk_index(
    templates: DataFrame, bands: Sequence[list[tuple[int, ...]]], min_containment: float
) -> DataFrame:
    """Build an inverted index from LSH `bucket` to `chunks`. `bands` is ordered by chunk size."""
    num_shingles = F.size("all_hashes")
    num_chunks = F.least(
        F.floor(num_shingles * (1 - min_containment) + 1e-9) + 1, num_shingles
    )
    chunk_size = F.least(
        F.floor(num_shingles / num_chunks), F.lit(CHUNK_SHINGLES)
    ).cast("int")
    chunk = F.struct("template", "offset", F.size("words").alias("span"))
    return (
        templates.withColumn("all_hashes", _shingle_hashes())
        .withColumn("number", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumn("offset", F.floor(F.col("number") * num_shingles / num_chunks))
        .withColumn("hashes", F.slice("all_hashes", F.col("offset") + 1, chunk_size))
        .withColumn("start", F.lit(0))
        .withColumn(
            "band",
            F.explode(F.element_at(F.array(*map(_bands_literal, bands)), chunk_size)),
        )
        .groupBy(_band_bucket(CHUNK_SHINGLES).alias("bucket"))
        .agg(F.collect_set(chunk).alias("chunks"))
    )


def _generate_band_multipliers(banding: Banding) -> list[tuple[int, ...]]:
    """Generate one odd multiplier per hash function per band, padding short bands by repetition."""
    random_bits = Random(banding.rows).getrandbits
    bands = (
        tuple(random_bits(31) | 1 for _ in range(banding.rows))
        for _ in range(banding.bands)
    )
    return [(band * _MAX_BAND_ROWS)[:_MAX_BAND_ROWS] for band in bands]


def _bands_literal(bands: Sequence[tuple[int, ...]]) -> Column:
    """Build an array literal with each band's two multipliers packed into a 64-bit integer."""
    return F.expr(f"array({', '.join(f'{high << 32 | low}L' for high, low in bands)})")


def _band_bucket(num_shingles: int) -> Column:
    """Pack the two MinHash values of a `band` into one bucket key.

    The values are computed over `num_shingles` elements of `hashes`, beginning at `start`.
    Multiplying by an odd number permutes the 31-bit hashes, which are already well mixed.
    """
    hashes = [
        F.get("hashes", F.col("start") + offset) for offset in range(num_shingles)
    ]
    high, low = (
        F.least(
            *((h * multiplier).bitwiseAND(_HASH_MASK) for h in hashes),
            F.lit(_HASH_MASK),
        )
        for multiplier in (
            F.shiftright("band", 32),
            F.col("band").bitwiseAND(_HASH_MASK),
        )
    )
    return F.shiftleft(high, 31).bitwiseOR(low)


def _shingle_hashes() -> Column:
    return map_shingles(
        "words", SHINGLE_WORDS, lambda *words: F.xxhash64(*words).bitwiseAND(_HASH_MASK)
    )


def _distinct_shingles(words_col: str) -> Column:
    return F.array_distinct(
        map_shingles(words_col, SHINGLE_WORDS, lambda *words: F.concat_ws(" ", *words))
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute each candidate's exact containment using shingle strings rather than hashes."""
    template_shingles = templates.withColumn(
        "shingles", _distinct_shingles("words")
    ).drop("words")
    intersection_size = F.size(
        F.array_intersect("shingles", _distinct_shingles("passage"))
    )
    return candidates.join(F.broadcast(template_shingles), "template").select(
        "key",
        "license",
        "family",
        "template",
        (intersection_size / F.size("shingles")).alias("containment"),
        F.size("shingles").alias("size"),
        F.greatest("word", F.lit(0)).alias("word"),
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Select the best match for each text and template.

    Matches that overlap a higher-ranked match from the same licence family are dropped.
    """
    best_offset = F.max_by("word", F.struct("containment", -F.col("word")))
    match_struct = F.struct(
        "license", "template", "containment", "word", "family", "size"
    )
    matches_by_doc = (
        verified.groupBy("key", "license", "family", "template", "size")
        .agg(F.max("containment").alias("containment"), best_offset.alias("word"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(match_struct)).alias("found"))
    )

    def suppresses(other: Column, match: Column) -> Column:
        max_distance = F.greatest(match["size"], other["size"]) + WINDOW_SHINGLES
        other_score, match_score = (
            F.array(m["containment"], m["size"]) for m in (other, match)
        )
        overlaps = F.abs(match["word"] - other["word"]) <= max_distance
        return (
            (other["family"] == match["family"])
            & overlaps
            & (other_score > match_score)
        )

    best_matches = F.filter(
        "found", lambda m: ~F.exists("found", lambda other: suppresses(other, m))
    )
    matches = F.transform(best_matches, lambda m: m.dropFields("family", "size"))
    return matches_by_doc.select("key", matches.alias("matches"))
