"""Queries over the fault log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs import exports
from rotorwatch.operators.episodes import END, START
from rotorwatch.plans import faults
from rotorwatch.queries.workspace import Workspace
from rotorwatch.sources.fleet import Fleet


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's fault episodes and their fault codes."""
    return exports.find_episodes(spark, Fleet(spark, data_dir).fault_path)


def fleet_wide_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault episodes, treating the whole fleet as a single series."""
    return faults.fleet_episodes(Fleet(spark, data_dir).faults())


def fault_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fault messages by 10-second tick, with the episode and time since the previous tick."""
    return faults.episode_ticks(Fleet(spark, data_dir).faults()).drop(START, END)


def episode_lookup(
    spark: SparkSession, data_dir: str, episode_ids: Sequence[int] = (3,)
) -> DataFrame:
    """Return the fault ticks of the given episodes."""
    return faults.look_up_episodes(Fleet(spark, data_dir).faults(), episode_ids)


def fault_pattern_search(
    spark: SparkSession, data_dir: str, pattern: str = "F1"
) -> DataFrame:
    """Return the fault ticks whose codes match a regex, e.g. to select a family of codes."""
    return faults.search_ticks(Fleet(spark, data_dir).faults(), pattern)


def fault_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each fault tick, with one 0/1 flag per code in the log."""
    workspace = Workspace(spark, "fault-flags")
    return exports.encode_fault_flags(
        spark, Fleet(spark, data_dir).fault_path, workspace.output
    )


def fault_flag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name and code of each flag in `fault_multi_hot`."""
    return faults.flag_names(Fleet(spark, data_dir).faults())


def fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and affected turbines per fault code, most frequent first."""
    return faults.count_faults(Fleet(spark, data_dir).faults()).orderBy("count_rank")


def fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fault message with the time since the previously logged message."""
    return faults.message_intervals(Fleet(spark, data_dir).faults())


def fault_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of fault codes within episodes."""
    return faults.cooccurrence(Fleet(spark, data_dir).faults())


def turbine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episode count, episode duration and time between episodes per turbine."""
    return faults.reliability_metrics(faults.episodes(Fleet(spark, data_dir).faults()))
