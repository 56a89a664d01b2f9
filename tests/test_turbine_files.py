"""Tests for reading raw turbine files. All data is synthetic; unusual values are intentional."""

from pyspark.sql import functions as F

from rotorwatch.session import create_small_dataframe
from rotorwatch.sources import turbine_files
from rotorwatch.sources.logs import SCADA_LOG
from tests.support import rows


def test_large_file_is_split_across_partitions_and_preserves_line_order(
    spark, tmp_path
):
    content = "".join(f"6/1/2014 0:00,{i}\n" for i in range(400))
    (tmp_path / "scada.csv").write_text(f"DateTime,Time\n{content}")
    lines = turbine_files.read_turbine_file(spark, tmp_path / "scada.csv", SCADA_LOG)
    assert (
        max(
            row_count
            for _, row_count in lines.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )
    assert [time for _, time in rows(lines, "line_id", "logger_time")] == list(
        range(400)
    )


def test_cast_precheck_patterns_match_exactly_the_castable_values(spark):
    values = [
        "7",
        " -7\t",
        "+7",
        "7.",
        "7.25",
        "-.5",
        "1E-3",
        "2d",
        "3.5f",
        "0x1p3",
        "NaN",
        "-inf",
    ]
    values += ["+Infinity", "", " ", "auto", "3 bar", "2014-06-01", "1,5", "1e"]
    df = create_small_dataframe(spark, [(value,) for value in values], "cell string")
    for data_type, pattern in turbine_files._CAST_PRECHECK_PATTERNS.items():
        castable = df.where(F.isnotnull(F.col("cell").try_cast(data_type)))
        assert rows(df.where(F.col("cell").rlike(pattern))) == rows(castable)
