"""Toxicity classification using a classifier chain with one linear model per category.

Each model (a link) uses a text's words and the preceding categories' probabilities as features.
In-sample predictions are overconfident, so later links would learn to overweight them. They are
therefore trained on *out-of-fold* probabilities, from per-fold models that exclude the row from
both fitting and vocabulary selection.

Training uses a bounded sample of the labelled documents. Scoring runs in the JVM, in one pass over
the texts and without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.texts import (
    document_id,
    map_shingles,
    tokenize_words,
    text_or_empty,
)
from rotorwatch.session import run_concurrently, stored
from rotorwatch.sources.folders import resolve_path, replacing

THRESHOLD = 0.5

_EXAMPLES_PER_TASK = 15_000
_DEDUP_SHINGLE_WORDS = 5
# In a small vocabulary every word is common in long texts, so a spurious feature is most harmful.
_MIN_LIKELIHOOD_RATIO = 1_000
# Keeps the vocabulary non-empty. Words are never empty, so it matches nothing.
_PLACEHOLDER_WORD = ""


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for training a classifier chain."""

    # Maximum number of labelled documents to train on, sampled by ID hash.
    max_examples: int = 50_000
    folds: int = 3
    # Vocabulary size limit per link, and a word's minimum positive-to-negative frequency ratio.
    max_words: int = 4_096
    min_lift: float = 4.0
    # Upper bound on the expected number of words that pass the significance test by chance.
    chance_words: float = 10.0
    # Cost of a false negative relative to a false positive.
    positive_weight: float = 3.0
    penalty: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted model per category, in the order in which they are applied."""

    links: Sequence[PipelineModel]

    @property
    def categories(self) -> list[str]:
        """The names of the label columns that the chain was trained on."""
        return [_get_category(link) for link in self.links]

    def classify(
        self,
        docs: DataFrame,
        reject: Sequence[str] | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Return `doc_id`, `p_<category>` for each category, and `rejected`, for every row.

        A row is rejected if the probability of any category in `reject` (default: all) is at least
        `threshold`. Scores depend only on the text, even for duplicate rows or null IDs. An empty
        text scores like one with no vocabulary words.
        """
        return self._score(docs, document_id()).select(
            "doc_id",
            *map(_probability_column_name, self.categories),
            self._is_rejected(reject, threshold).alias("rejected"),
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        reject: Sequence[str] | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Filter out the rows that `classify` rejects."""
        scored = self._score(docs, F.struct("*").alias("_row"))
        return scored.where(~self._is_rejected(reject, threshold)).select("_row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain as a new version at `path`."""
        with replacing(spark, path) as staging:
            PipelineModel(list(self.links)).save(staging)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest chain saved at `path`."""
        return cls(
            PipelineModel.load(resolve_path(spark, path, "classifier chain")).stages
        )

    def _score(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        # The explode stops Spark from re-tokenizing the text in each term of a downstream filter.
        words = F.explode(F.array(F.array_distinct(tokenize_words(text_or_empty()))))
        tokenized = docs.select(passthrough_col, words.alias("_words"))
        return reduce(_predict, self.links, _with_brevity(tokenized))

    def _is_rejected(self, reject: Sequence[str] | None, threshold: float) -> Column:
        names = self.categories if reject is None else reject
        conditions = (
            F.col(_probability_column_name(name)) >= threshold for name in names
        )
        return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit one link per category. `labels` has a `doc_id` and a 0/1 column for each category.

    A null label excludes the document from that category's fit only. Conflicting labels for an ID
    resolve to 1. A category without positive examples is never predicted.

    Texts are deduplicated by labels and MinHash, which removes exact and most near duplicates.
    Otherwise every word of a heavily duplicated toxic text would look toxic, and the duplicates
    would leak across folds.
    """
    if not categories or settings.folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    spark = docs.sparkSession
    sample = stored(_sample_labelled_docs(docs, labels, categories, settings))
    sample = _with_brevity(
        sample.withColumn("_words", F.array_remove(F.split("_words", " "), ""))
    )

    # Only links that feed later links need a model for each held-out fold.
    held_out = {name: [None, *range(settings.folds)] for name in categories}
    held_out[categories[-1]] = [None]
    fits = [(name, fold) for name in categories for fold in held_out[name]]
    counts = _WordCounts(sample, categories, settings)
    selected_words = run_concurrently(
        spark, [partial(counts.telling_words, *fit) for fit in fits]
    )
    vocabularies = dict(zip(fits, selected_words))

    combined_vocabulary = F.split(
        F.lit(" ".join(sorted(set().union(*selected_words)))), " "
    )
    examples = sample.withColumn(
        "_words", F.array_intersect("_words", combined_vocabulary)
    )
    num_partitions = counts.examples // _EXAMPLES_PER_TASK + 1
    links = []
    for index, name in enumerate(categories):
        examples = stored(examples).coalesce(num_partitions)
        fit = partial(_fit_link, examples, name, categories[:index], settings)
        link, *fold_models = run_concurrently(
            spark,
            [partial(fit, fold, vocabularies[name, fold]) for fold in held_out[name]],
        )
        links.append(link)
        if fold_models:
            examples = _predict_out_of_fold(examples, fold_models)
    return ClassifierChain(links)


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    aggs = [
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(name)
        for name in categories
    ]
    sampled_labels = (
        labels.groupBy(document_id())
        .agg(*aggs)
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)))
        .limit(settings.max_examples)
    )
    hashes = map_shingles("_words", _DEDUP_SHINGLE_WORDS, F.xxhash64)
    return (
        docs.select(document_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("_words", tokenize_words(text_or_empty()))
        .withColumn("_minhash", F.coalesce(F.array_min(hashes), F.xxhash64("_words")))
        .withColumn("_words", F.array_join(F.array_distinct("_words"), " "))
        .groupBy("_minhash", *categories)
        .agg(F.min("_words").alias("_words"))
        .withColumn(
            "_fold", F.pmod(F.hash("_minhash", F.lit(settings.seed)), settings.folds)
        )
    )


class _WordCounts:
    """Document frequency of each word by category, label and fold."""

    def __init__(
        self, examples: DataFrame, categories: Sequence[str], settings: ChainSettings
    ) -> None:
        self._settings = settings
        aggs = [
            F.count_if((F.col(name) == label) & (F.col("_fold") == fold)).alias(
                f"{name}_{label}_{fold}"
            )
            for name in categories
            for label in (0, 1)
            for fold in range(settings.folds)
        ]
        aggs.append(F.count("*").alias("examples"))
        by_word = examples.withColumn("_word", F.explode("_words")).groupBy("_word")
        self._counts = stored(by_word.agg(*aggs).where("examples > 1"))
        self._totals = examples.agg(*aggs).first()
        self.examples = self._totals.examples
        likelihood_ratio = max(
            self._counts.count() / settings.chance_words, _MIN_LIKELIHOOD_RATIO
        )
        self._significant = 2 * math.log(likelihood_ratio)

    def telling_words(self, category: str, held_out: int | None) -> list[str]:
        """Select words associated with a category using a G-test, excluding the held-out fold."""
        folds = [fold for fold in range(self._settings.folds) if fold != held_out]
        cols_by_label = [
            [f"{category}_{label}_{fold}" for fold in folds] for label in (0, 1)
        ]
        negatives, positives = (
            sum(self._totals[col] for col in cols) for cols in cols_by_label
        )
        neg_count, pos_count = (sum(map(F.col, cols)) for cols in cols_by_label)
        if not negatives or not positives:
            return []
        g_statistic = 2 * (
            _log_likelihood(pos_count, positives)
            + _log_likelihood(neg_count, negatives)
            - _log_likelihood(pos_count + neg_count, positives + negatives)
        )
        meets_min_lift = (
            pos_count / positives >= self._settings.min_lift * neg_count / negatives
        )
        candidates = self._counts.where(
            meets_min_lift & (g_statistic >= self._significant)
        )
        top_words = candidates.orderBy(g_statistic.desc(), "_word").limit(
            self._settings.max_words
        )
        return [word for (word,) in top_words.select("_word").collect()]


def _log_likelihood(hits: Column, trials: int) -> Column:
    """Return the binomial log-likelihood at the observed rate. Spark's log(0) is null."""
    return sum(
        F.coalesce(n * F.log(n / trials), F.lit(0.0)) for n in (hits, trials - hits)
    )


def _fit_link(
    examples: DataFrame,
    category: str,
    earlier: Sequence[str],
    settings: ChainSettings,
    held_out: int | None,
    vocabulary: list[str],
) -> PipelineModel:
    numeric_cols = ["_brevity", *map(_probability_column_name, earlier)]
    training = examples.where(
        F.col(category).isNotNull() & ~F.col("_fold").eqNullSafe(held_out)
    )
    weight = F.when(F.col(category) == 1, settings.positive_weight).otherwise(1.0)
    weighted = training.select(
        "_words", *numeric_cols, category, weight.alias("_weight")
    )
    if not vocabulary:
        # A class may have no examples. One low-weight dummy row per class keeps the fit defined.
        dummy = [
            F.array(),
            *(F.lit(0.0) for _ in numeric_cols),
            "id",
            F.pow(0.1, F.col("id") + 1),
        ]
        weighted = weighted.union(
            examples.sparkSession.range(2, numPartitions=1).select(dummy)
        )
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary or [_PLACEHOLDER_WORD],
            inputCol="_words",
            outputCol="_present",
            binary=True,
        ),
        Normalizer(inputCol="_present", outputCol="_scaled"),
        VectorAssembler(inputCols=["_scaled", *numeric_cols], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol=category,
            weightCol="_weight",
            probabilityCol="_classes",
            rawPredictionCol="",
            predictionCol="",
            regParam=settings.penalty,
            standardization=False,
            maxIter=40,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted)


def _predict_out_of_fold(
    examples: DataFrame, fold_models: Sequence[PipelineModel]
) -> DataFrame:
    folds = (examples.where(F.col("_fold") == fold) for fold in range(len(fold_models)))
    return reduce(DataFrame.unionByName, map(_predict, folds, fold_models))


def _predict(rows: DataFrame, link: PipelineModel) -> DataFrame:
    probability = vector_to_array("_classes")[1].alias(
        _probability_column_name(_get_category(link))
    )
    return link.transform(rows).select(*rows.columns, probability)


def _with_brevity(tokenized: DataFrame) -> DataFrame:
    """Add a length feature that saturates, so a very long text cannot outweigh word features."""
    return tokenized.withColumn("_brevity", 1 / (1 + F.size("_words") / 10))


def _get_category(link: PipelineModel) -> str:
    return link.stages[-1].getLabelCol()


def _probability_column_name(category: str) -> str:
    return f"p_{category}"
