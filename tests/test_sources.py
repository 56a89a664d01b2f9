"""Round-trip tests for tables, text files and databases: no lost, duplicated or altered rows."""

import csv
import json
import shutil
import uuid
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import Period
from rotorwatch.sources import tables, turbine_files
from rotorwatch.sources.folders import Folder
from rotorwatch.sources.logs import STATUS_LOG, Quarantine
from rotorwatch.sources.tables import TableLayout, Table
from tests.support import at, crash_before_commit, rows

LAYOUT = TableLayout("ts timestamp_ntz, value int", ("ts",), "ts")

# Synthetic strings that exercise CSV and JSON escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    " a,b ",
    '"',
    'x\\"',
    "back\\",
    "a\rb",
    "a\r\nb\n",
    "NULL",
    "#",
    "é",
    "é",
    None,
]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "table", LAYOUT)
    seeded_table.insert_if_absent(
        create_small_dataframe(spark, [(at("00:00"), 1)], LAYOUT.schema)
    )
    return seeded_table


@pytest.fixture
def hard_values(spark):
    ts = datetime(2014, 3, 9, 2, 30, 0, 123_456)
    data = [
        (i, ts, 0.1 + 0.2 * 10**i, text) for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return create_small_dataframe(
        spark,
        [*data, (-1, None, None, None)],
        "id int, ts timestamp_ntz, x double, text string",
    )


def test_insert_if_absent_keeps_first_row_and_is_idempotent(spark, table):
    data = [(at("00:00"), 9, 0), (at("00:10"), 3, 2), (at("00:10"), 2, 1)]
    batch_df = create_small_dataframe(spark, data, f"{LAYOUT.schema}, line int")
    first_load_id, second_load_id = (
        table.insert_if_absent(batch_df, order=["line"]) for _ in range(2)
    )
    assert rows(table.read_loads()) == [
        (at("00:00"), 1, 0),
        (at("00:10"), 2, first_load_id),
    ]
    assert table.read_load(second_load_id).count() == 0


def test_crash_before_commit_leaves_table_unchanged(spark, table, tmp_path):
    batch_df = create_small_dataframe(spark, [(at("00:10"), 2)], LAYOUT.schema)
    for write in (table.insert_if_absent, table.replace):
        with crash_before_commit(tmp_path):
            write(batch_df)
        assert rows(table.read(), "value") == [(1,)]
    table.insert_if_absent(batch_df)
    assert rows(table.read(), "value") == [(1,), (2,)]


def test_replace_preserves_existing_reader_snapshot(spark, table):
    snapshot_df = table.read()
    table.replace(create_small_dataframe(spark, [(at("00:10"), 2)], LAYOUT.schema))
    assert rows(table.read(), "value") == [(2,)]
    assert rows(snapshot_df, "value") == [(1,)]


def test_conflicting_append_with_same_load_id_fails(spark, table):
    load_id = table.next_load()
    batch_df = create_small_dataframe(spark, [(at("00:10"), 2)], LAYOUT.schema)
    table.append(batch_df, load_id)
    with pytest.raises(FileExistsError):
        table.append(batch_df, load_id)
    assert table.read().count() == 2


def test_compaction_preserves_rows_and_time_filtered_reads(spark, table):
    days = ["2014-06-01", "2014-06-30", "2014-07-01"]
    for day in days:
        table.insert_if_absent(
            create_small_dataframe(spark, [(at("12:00", day), 2)], LAYOUT.schema)
        )
    original_rows = rows(table.read())
    table.compact()
    assert rows(table.read()) == original_rows
    assert len(table.read().inputFiles()) == 2
    assert rows(table.read([date(2014, 6, 30)])) == original_rows[2:3]
    assert (
        rows(table.read(Period(at("12:00"), at("12:00", days[1]))))
        == original_rows[1:3]
    )
    assert table.read([]).count() == 0


def test_single_day_listing_cost_does_not_grow_with_load_count(table):
    version = table.folder.newest_version()
    read_date = date(2014, 6, 1)

    def count_listed_paths():
        match_counts = []
        original_matches = Folder._matches

        def record_matches(folder, pattern):
            match_counts.append(len(result := original_matches(folder, pattern)))
            return result

        with patch.object(Folder, "_matches", record_matches):
            table.next_load()
            assert table.read([read_date]).count() == 1
        return sum(match_counts)

    initial_count = count_listed_paths()
    # Copy the first load to simulate batches from later days.
    for load_id in range(1, 300):
        shutil.copytree(
            f"{version.path}/load={0:09}", f"{version.path}/load={load_id:09}"
        )
        tables._write_day_markers(
            version, load_id, [read_date + timedelta(days=1 + load_id // 20)]
        )
    assert count_listed_paths() == initial_count
    assert table.next_load() == 300


def test_quarantine_reads_existing_rows_only_for_possible_duplicates(spark, tmp_path):
    quarantine = Quarantine(spark, tmp_path)

    def add_and_count_reads(*line_ids):
        lines = create_small_dataframe(
            spark, [(line_id, 1, "soon") for line_id in line_ids], STATUS_LOG.schema
        )
        with patch.object(quarantine, "read", wraps=quarantine.read) as read_spy:
            quarantine.add(STATUS_LOG.rejects(lines))
        return read_spy.call_count

    assert [
        add_and_count_reads(-5, 2),
        add_and_count_reads(),
        add_and_count_reads(7),
    ] == [0, 0, 0]
    assert [add_and_count_reads(2, 3), add_and_count_reads(7)] == [1, 1]
    assert rows(quarantine.read(), "line_id") == [(-5,), (2,), (3,), (7,)]


def test_read_turbine_file_preserves_row_order_with_multiline_fields(spark, tmp_path):
    path = tmp_path / "status.csv"
    body = "".join(f',{i},"two\nlines"\n' for i in range(3000))
    path.write_text("Time,Main Status,Status Text\n" + body)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    lines = turbine_files.read_turbine_file(session, path, STATUS_LOG)
    assert [code for _, code in rows(lines, "line_id", "main_status")] == list(
        range(3000)
    )
