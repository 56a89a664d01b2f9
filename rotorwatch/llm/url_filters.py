"""URL filtering by explicit rules, falling back to a learned tree of path templates per host.

A host's paths form a tree of segments, which is generalised from the root down. Numbers and IDs
become `{n}` and `{id}`. A segment keeps its own branch only if it is frequent, and either has no
siblings or differs significantly from them in its bad-label rate. All other segments and their
subtrees merge into one `*` branch. A template is rejected if its *purity*, the smoothed bad-label
rate, reaches a threshold.

The tree is a table built level by level from aggregate counts, so no task has to hold a whole host.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.joins import join_lookup
from rotorwatch.session import stored

# Matches a standalone UUID or long hex string.
_OPAQUE_ID_PATTERN = r"(?i)(?<![0-9a-z])([0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}|[0-9a-f]{16,})(?![0-9a-z])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.com/de/`."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates."""

    # Any deeper part of the path is left unsplit in the last segment.
    max_depth: int = 6
    # A segment with fewer URLs is treated as a wildcard.
    min_support: int = 5
    # Chi-squared threshold for a branch to differ from its siblings; 6.63 corresponds to p = 0.01.
    min_chi_squared: float = 6.63
    # Pseudo-count that smooths a template's rate toward that of the rest of its host, which is in
    # turn smoothed toward the base rate with the same pseudo-count.
    smoothing: float = 2.0
    base_rate: float = 0.1
    reject_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for every row.

    `labels` has a `url`, which need not appear in `pages`, and a `bad` flag. Null labels are
    ignored, and duplicates each count. The longest matching rule applies, and `block` wins ties.
    If no rule matches, a page is blocked only if its template is rejected, which requires labels.

    The host follows the first `://`, with ASCII letters lowercased; the path ends before `?` or
    `#`. Both are empty for a null URL or one without `://`. Duplicate rows and rows with null IDs
    are classified too.
    """
    urls = _parse_urls(pages, "page_id")
    templates = learn_templates(pages, labels, settings)
    scored = join_lookup(
        urls, templates, ["host", "shape"], "page_id", "left", row_counts="urls"
    )
    learned_verdict = F.when(
        F.col("purity") >= settings.reject_purity, "block"
    ).otherwise("allow")
    return scored.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fit")[0].alias("rule"),
        F.coalesce(F.col("fit")[1], learned_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `urls` count, `template` and `purity` for each `host` and path `shape`.

    A shape is a path with its numbers and IDs replaced by placeholders.
    """
    urls = _parse_urls(pages).unionByName(
        _parse_urls(labels, "bad"), allowMissingColumns=True
    )
    paths = stored(
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("urls"),
            F.count("bad").alias("labelled"),
            F.count_if(F.col("bad").cast("boolean")).alias("bad"),
        )
        .withColumn("template", F.lit(""))
    )
    segments = F.split("shape", "/", settings.max_depth + 1)
    for level in range(1, paths.agg(F.max(F.size(segments))).first()[0] or 0):
        paths = stored(
            _extend_templates(
                paths.withColumn("segment", F.get(segments, level)), settings
            )
        )
    return stored(_with_purity(paths, settings))


def _parse_urls(df: DataFrame, *extra_cols: str) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    shape = F.regexp_replace(
        F.regexp_replace(path, _OPAQUE_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return df.select(
        *extra_cols, host.alias("host"), path.alias("path"), shape.alias("shape")
    )


def _extend_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append each path's next `segment` to its template, as either a literal or a wildcard."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    active_paths = paths.where(F.col("segment").isNotNull())
    frequent = _totals(active_paths, branch_keys).where(
        F.col("urls") >= settings.min_support
    )
    parent_totals = stored(_totals(active_paths, parent_keys, "all_"))
    joined = join_lookup(
        frequent, parent_totals, parent_keys, "segment", row_counts="all_urls"
    )

    labelled = F.col("labelled").cast("double")
    bad = F.col("bad")
    all_labelled = F.col("all_labelled").cast("double")
    all_bad = F.col("all_bad")
    chi_squared = F.try_divide(
        all_labelled * (bad * all_labelled - labelled * all_bad) ** 2,
        labelled * (all_labelled - labelled) * all_bad * (all_labelled - all_bad),
    )
    is_literal = (chi_squared >= settings.min_chi_squared) | (
        F.col("urls") == F.col("all_urls")
    )
    literals = stored(
        joined.where(is_literal).select(*branch_keys, F.col("urls").alias("support"))
    )

    next_segment = F.when(F.col("support").isNotNull(), F.col("segment"))
    next_segment = next_segment.when(F.col("segment").isNotNull(), "*")
    return (
        join_lookup(paths, literals, branch_keys, "shape", "left", row_counts="support")
        .withColumn("template", F.concat_ws("/", "template", next_segment))
        .drop("segment", "support")
    )


def _with_purity(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth(bad: Column, labelled: Column, prior: Column | float) -> Column:
        return (bad + settings.smoothing * prior) / (labelled + settings.smoothing)

    bad, labelled = F.col("bad"), F.col("labelled")
    prior = smooth(
        F.col("all_bad") - bad, F.col("all_labelled") - labelled, settings.base_rate
    )
    key = ["host", "template"]
    hosts = stored(_totals(paths, ["host"], "all_"))
    templates = join_lookup(
        _totals(paths, key), hosts, ["host"], "template", row_counts="all_urls"
    )
    purities = templates.select(
        *key,
        F.col("urls").alias("support"),
        smooth(bad, labelled, prior).alias("purity")
    )
    return join_lookup(
        paths, stored(purities), key, "shape", row_counts="support"
    ).select("host", "shape", "urls", "template", "purity")


def _totals(paths: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return paths.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith("." + rule.host.lower())
            & F.col("path").startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))
