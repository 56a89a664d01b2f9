"""Aggregation of the fault log into ticks, episodes and statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import round_time, seconds_between
from rotorwatch.functions.values import (
    collect_in_order,
    flag,
    concat_codes,
    matches_code_pattern,
)
from rotorwatch.operators.episodes import (
    END,
    EPISODE,
    START,
    aggregate_bursts,
    episode_bounds,
    merge_into_episodes,
    assign_episode_ids,
    sessionize,
)
from rotorwatch.operators.joins import join_intervals, join_lookup
from rotorwatch.operators.rows import distinct_values, filter_by_values
from rotorwatch.operators.timeline import TICK
from rotorwatch.operators.windows import add_row_number, time_since_previous
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize, get_parallelism
from rotorwatch.settings import EPISODE_RULE, EpisodeRule

FLAG_PREFIX = "Fault_"


def round_to_ticks(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Add `tick`, the fault message's timestamp rounded to the nearest tick."""
    return faults.withColumn(TICK, round_time("ts", rule.tick))


def group_faults_by_tick(
    faults: DataFrame, rule: EpisodeRule = EPISODE_RULE
) -> DataFrame:
    """Return one row per turbine and tick, with its distinct `codes` in log order."""
    return (
        round_to_ticks(faults, rule)
        .groupBy(TURBINE_ID, TICK, "fault")
        .agg(F.min("line_id").alias("line_id"))
        .groupBy(TURBINE_ID, TICK)
        .agg(collect_in_order("fault", "line_id").alias("codes"))
    )


def episodes(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Return each turbine's episodes: `episode_id`, first tick `start_ts` and last tick `end_ts`."""
    return episode_bounds(round_to_ticks(faults, rule), [TURBINE_ID], TICK, rule.gap)


def label_faults(df: DataFrame, episodes: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add `is_fault` and the columns of the episode containing the row's timestamp, if any."""
    labelled = join_intervals(df, episodes, [TURBINE_ID], time_col, "left")
    return labelled.withColumn("is_fault", flag(F.isnotnull(EPISODE))).drop(START, END)


def summarize_episodes(
    faults: DataFrame, rule: EpisodeRule = EPISODE_RULE
) -> DataFrame:
    """Return episodes with their number of `ticks` and their `faults` in order of first appearance."""

    def collect_distinct_codes(order_by: str) -> Column:
        return F.array_distinct(F.flatten(collect_in_order("codes", order_by)))

    ticks = group_faults_by_tick(faults, rule)
    bursts = aggregate_bursts(
        ticks,
        [TURBINE_ID],
        TICK,
        rule.gap,
        F.count("*").alias("ticks"),
        collect_distinct_codes(TICK).alias("codes"),
    )
    agg_exprs = F.sum("ticks").alias("ticks"), concat_codes(
        collect_distinct_codes(START)
    ).alias("faults")
    return merge_into_episodes(bursts, [TURBINE_ID], rule.gap, *agg_exprs)


def episode_causes(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Return episodes with their `first_fault`, the first code logged on the first tick."""
    first_message = F.min(F.struct(TICK, "line_id", "fault")).alias("opening")
    bursts = aggregate_bursts(
        round_to_ticks(faults, rule), [TURBINE_ID], TICK, rule.gap, first_message
    )
    return merge_into_episodes(
        bursts, [TURBINE_ID], rule.gap, F.min("opening")["fault"].alias("first_fault")
    )


def episode_ticks(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Return fault ticks with their `faults`, the time since the previous tick, and their episode."""
    ticks = group_faults_by_tick(faults, rule).select(
        TURBINE_ID, TICK, concat_codes("codes").alias("faults")
    )
    return sessionize(ticks, [TURBINE_ID], TICK, rule.gap)


def look_up_episodes(
    faults: DataFrame, episode_ids: Sequence[int], rule: EpisodeRule = EPISODE_RULE
) -> DataFrame:
    """Return the fault ticks for the given episode IDs across all turbines."""
    matching_ticks = filter_by_values(episode_ticks(faults, rule), EPISODE, episode_ids)
    return matching_ticks.select(TURBINE_ID, TICK, EPISODE, "faults", START, END)


def fleet_episodes(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Sessionize the whole fleet's faults as one series, counting `ticks` and `turbines` per episode.

    In a large fleet nearly all rows fall into one episode. To avoid skew, both counts are computed
    separately from the episode IDs, using aggregations distributed by tick and by turbine.
    """
    messages = round_to_ticks(faults, rule)
    fleet_bursts = aggregate_bursts(
        messages.select(TICK).distinct(),
        [],
        TICK,
        rule.gap,
        F.count("*").alias("ticks"),
    )
    merged_episodes = merge_into_episodes(
        fleet_bursts, [], rule.gap, F.sum("ticks").alias("ticks")
    )
    turbine_burst_starts = aggregate_bursts(
        messages, [TURBINE_ID], TICK, rule.gap
    ).select(TURBINE_ID, F.col(START).alias(TICK))
    return (
        join_intervals(turbine_burst_starts, merged_episodes, [], TICK)
        .groupBy(*merged_episodes.columns)
        .agg(F.count_distinct(TURBINE_ID).alias("turbines"))
    )


def search_ticks(
    faults: DataFrame, pattern: str, rule: EpisodeRule = EPISODE_RULE
) -> DataFrame:
    """Return ticks whose concatenated codes match a regex; `has_exact` flags an exact code match."""
    return (
        group_faults_by_tick(faults, rule)
        .where(matches_code_pattern("codes", pattern))
        .select(
            TURBINE_ID,
            TICK,
            concat_codes("codes").alias("faults"),
            flag(F.array_contains("codes", pattern)).alias("has_exact"),
        )
    )


def flag_names(faults: DataFrame) -> DataFrame:
    """Map each distinct `fault` code to a `flag_no`, ordered by first appearance, and a `flag_name`."""
    return distinct_values(faults, "fault", "line_id").select(
        F.col("first_seen_no").alias("flag_no"),
        F.concat(F.lit(FLAG_PREFIX), "fault").alias("flag_name"),
        "fault",
    )


def encode_faults(
    faults: DataFrame, flag_lookup: DataFrame, rule: EpisodeRule = EPISODE_RULE
) -> DataFrame:
    """Multi-hot encode each fault tick as `flags`, by exact match on the codes in `flag_lookup`."""
    flag_indices = F.sequence(F.lit(0), F.lit(flag_lookup.count() - 1))
    flags = F.transform(
        flag_indices, lambda index: flag(F.array_contains("raised", index))
    )
    return (
        join_lookup(round_to_ticks(faults, rule), flag_lookup, ["fault"], "line_id")
        .groupBy(TURBINE_ID, TICK)
        .agg(F.collect_set("flag_no").alias("raised"))
        .select(TURBINE_ID, TICK, flags.alias("flags"))
    )


def add_flag_columns(ticks: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Add a 0/1 indicator column for each of `codes` to the output of `group_faults_by_tick`."""
    flags = {
        FLAG_PREFIX + code: flag(F.array_contains("codes", code)) for code in codes
    }
    return ticks.withColumns(flags)


def count_faults(faults: DataFrame) -> DataFrame:
    """Count `messages` and `turbines` per fault code, ranked by frequency and by first appearance."""
    counts = (
        faults.select("line_id", TURBINE_ID, "fault")
        .distinct()
        .groupBy("fault")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(TURBINE_ID).alias("turbines"),
            F.min("line_id").alias("first_line_id"),
            (-F.count("*")).alias("rarity"),
        )
    )
    by_first_seen = add_row_number(
        materialize(counts), [], ["first_line_id"], "first_seen_no"
    )
    ranked = add_row_number(
        materialize(by_first_seen), [], ["rarity", "first_line_id"], "rank"
    )
    count_rank = (F.col("rank") + 1).alias("count_rank")
    return ranked.select("fault", "messages", "turbines", count_rank, "first_seen_no")


def message_intervals(faults: DataFrame) -> DataFrame:
    """Deduplicate fault messages and add the seconds since the turbine's previously logged one."""
    return time_since_previous(
        materialize(faults.distinct()), [TURBINE_ID], ["line_id"]
    )


def cooccurrence(faults: DataFrame, rule: EpisodeRule = EPISODE_RULE) -> DataFrame:
    """Count the episodes containing each code pair, and their `share` of the first code's episodes.

    To avoid a self-join on messages or episodes, episodes are first counted by their set of codes,
    and only the distinct sets are exploded into code pairs.
    """
    bursts = aggregate_bursts(
        round_to_ticks(faults, rule),
        [TURBINE_ID],
        TICK,
        rule.gap,
        F.collect_set("fault").alias("codes"),
    )
    code_sets = (
        assign_episode_ids(bursts, [TURBINE_ID], rule.gap)
        .select(TURBINE_ID, EPISODE, F.explode("codes").alias("fault"))
        .groupBy(TURBINE_ID, EPISODE)
        .agg(F.sort_array(F.collect_set("fault")).alias("codes"))
        .groupBy("codes")
        .count()
    )
    exploded_codes = code_sets.withColumn("fault", F.explode("codes"))
    episode_counts = exploded_codes.groupBy("fault").agg(
        F.sum("count").alias("episodes")
    )
    return (
        exploded_codes.repartition(get_parallelism(faults.sparkSession))
        .withColumn("other_fault", F.explode(F.array_remove("codes", F.col("fault"))))
        .groupBy("fault", "other_fault")
        .agg(F.sum("count").alias("shared_episodes"))
        .join(episode_counts, "fault")
        .withColumn("share", F.col("shared_episodes") / F.col("episodes"))
    )


def reliability_metrics(episodes: DataFrame) -> DataFrame:
    """Compute each turbine's episode count, duration statistics and mean time between episodes."""
    duration = seconds_between(START, END)
    fault_free_seconds = seconds_between(F.min(START), F.max(END)) - F.sum(duration)
    return episodes.groupBy(TURBINE_ID).agg(
        F.count("*").alias("episodes"),
        F.sum(duration).alias("fault_seconds"),
        F.max(duration).alias("longest_seconds"),
        F.avg(duration).alias("mean_fault_seconds"),
        F.try_divide(fault_free_seconds, F.count("*") - 1).alias("mean_calm_seconds"),
    )
