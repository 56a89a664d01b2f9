"""Tests for the CLI and the shared job directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from rotorwatch import cli
from rotorwatch.session import get_shared_dir
from rotorwatch.settings import MINUTE, Period
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.folders import resolve_path


def parse(command: str):
    return cli.build_parser().parse_args(command.split())


def test_options_are_converted_to_parameter_types():
    tuning_args = parse(
        "job tune_model --scada a --fault b --model c --depths 2 3 --period 2014-01-01..2014-02-01"
    )
    assert (tuning_args.scada_path, tuning_args.depths) == ("a", [2, 3])
    assert tuning_args.period == Period(datetime(2014, 1, 1), datetime(2014, 2, 1))

    score_command = (
        "stream score_readings --source a --model b --predictions c --progress d"
    )
    assert parse(score_command).every == 5 * MINUTE
    assert parse(f"{score_command} --every 1h").every == 60 * MINUTE
    assert parse(f"{score_command} --every none").every is None
    with pytest.raises(SystemExit):
        parse(f"{score_command} --every often")


def test_readme_lists_all_named_queries():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    names = [query.__name__ for query in cli.find_entry_points("rotorwatch.queries")]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_job_applies_options_and_saves_result(spark, small_fleet, tmp_path):
    fleet = Fleet(spark, small_fleet)
    cli.main(
        [
            "job",
            "find_episodes",
            "--fault",
            fleet.fault_path,
            "--gap",
            "9999d",
            "--save",
            str(tmp_path),
        ]
    )
    turbine_count = fleet.faults().select("turbine_id").distinct().count()
    assert spark.read.parquet(resolve_path(spark, tmp_path)).count() == turbine_count


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["query", "fault_counts", "--data-dir", str(tmp_path)])
    assert "fault_log does not exist" in capsys.readouterr().err


def test_rejects_cluster_without_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
