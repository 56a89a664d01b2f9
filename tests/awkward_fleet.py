"""A small synthetic fleet dataset covering edge cases that could break a query.

Line ids are sparse and span the full 64-bit range, a third of the readings share one timestamp,
the sources cover different periods, and timestamps include New York's spring DST gap.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rotorwatch import schema
from rotorwatch.schema import FEATURES, SENSORS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_START_TIMES = {
    1: datetime(2014, 12, 31, 17),
    2: datetime(2014, 3, 8, 22),
    -3: datetime(2014, 4, 30, 20),
    2**40: datetime(1999, 12, 31, 20),
    5: datetime(1969, 12, 31, 20),
    6: datetime(2014, 12, 31, 15),
}

# Deliberately malformed timestamps and text values.
_BAD_TIMES = [
    None,
    "",
    " ",
    "soon",
    "2/30/2014 8:10",
    "1/1/2015 24:00",
    "١/١/٢٠١٥ ٠:٠٠",
]
_TEXTS = [
    None,
    "",
    "auto",
    "Auto ",
    " a,b",
    'say "stop"',
    "back\\",
    "two\r\nlines",
    "NULL",
    "é",
    "é",
]
_CODES = ["F1", "F1", "F1", "F2", "F10", "f1", "F2 ", "F1,F2", 'F"3', "", None]

_UPLOADS = [
    None,
    "",
    "\r\n\n",
    "DateTime,Never read",
    "DateTime\n1/1/2015 0:00",
    "1/1/2015 0:00,1\n1/1/2015 0:10,2",
    " DateTime,Wind\n1/1/2015 0:00,1",
    "DateTime,Oil temp.,OIL: TEMP\n1/1/2015 0:00,1,2",
    "DateTime,Date.Time\n1/1/2015 0:00,1",
    "\nDateTime,Öl: Füllstand (%),Count\r\n1/1/2015 0:00,,7\r\n\r\n01/01/2015 00:00,2.5,-8\r\n",
    "DateTime,Count,ÖL FÜLLSTAND (%)\n1/1/2015 0:00,9,3\n1/1/2015 0:10,10,NaN\n1/1/2015 0:20,1",
    "DateTime,Mode,Long,Empty\n1/1/2015 0:00,1,1234567890123456789,\nsoon,x,x,x",
    "DateTime,Mode,Long,Empty\n3/9/2014 2:30,1e3,5,",
    "DateTime,Tail,\n1/1/2015 0:00,1,2\n1/1/2015 0:10,1,2,3\n1/1/2015 0:20,4,5\r",
]


def write_table(path: Path, ddl: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file."""
    fields = [column.split() for column in ddl.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_edge_case_fleet(data_dir: Path, seed: int = 7) -> None:
    """Write all fleet tables to `data_dir`, with rows in random order."""
    rng = random.Random(seed)
    tables = {
        "scada_files": (
            schema.UPLOADS_SCHEMA,
            [(2**40 - i, i % 2, content) for i, content in enumerate(_UPLOADS * 3)],
        ),
        "scada_raw": (schema.SCADA_LOG_SCHEMA, _make_scada_lines(rng)),
        "status_log": (schema.STATUS_LOG_SCHEMA, _make_status_lines(rng)),
        "fault_log": (schema.FAULT_LOG_SCHEMA, _make_fault_lines(rng)),
        "sensor_store": (schema.RECORDS_SCHEMA, _make_records(rng)),
        "stored_predictions": (schema.PREDICTIONS_SCHEMA, _predictions(rng)),
        "forest_nodes": (schema.FOREST_NODES_SCHEMA, _make_forest(rng)),
    }
    for name, (ddl, rows) in tables.items():
        write_table(data_dir / f"{name}.parquet", ddl, rng.sample(rows, len(rows)))


def _walk(
    rng: random.Random, start: datetime, count: int, steps: list[int]
) -> list[datetime]:
    """Generate timestamps by a random walk of `steps` seconds; negative steps model late data."""
    times = [start]
    while len(times) < count:
        times.append(times[-1] + timedelta(seconds=rng.choice(steps)))
    return times


def _with_line_ids(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    """Interleave the turbines' lines, corrupt a few timestamps, and assign ascending line ids."""
    positions = {turbine: 0.0 for turbine, *_ in lines}
    arrivals = []
    for turbine, time, *values in lines:
        positions[turbine] += rng.random()
        if rng.random() < 0.05:
            time = rng.choice([*_BAD_TIMES, f"{time} ", f"{time}\n", f"0{time}:00"])
        arrivals.append((positions[turbine], (turbine, time, *values)))
    ids = sorted(rng.randrange(-(2**63), 2**62) for _ in lines[::2])
    ids += range(2**63 - len(lines) + len(ids), 2**63)
    return [
        (line_id, *line)
        for line_id, (_, line) in zip(ids, sorted(arrivals), strict=True)
    ]


def _value(rng: random.Random) -> float | None:
    return rng.choices(
        [None, float("nan"), 5.0, round(rng.uniform(0, 10), 3)], [1, 1, 8, 50]
    )[0]


def _make_scada_lines(rng: random.Random) -> list[tuple]:
    steps = [600] * 12 + [0, 60, 300, 300, -1800, 4200]
    turbine_times = [
        (turbine, time)
        for turbine, start in _START_TIMES.items()
        for time in _walk(rng, start, 80, steps)
    ]
    turbine_times += [(1, datetime(2014, 12, 31, 23, 55))] * 240
    turbine_times += [
        (1, datetime(2015, 1, 1)),
        (1, datetime(2015, 1, 3, 1)),
        (-3, datetime(2014, 5, 1)),
    ]
    turbine_times += [(7, datetime(2014, 6, 1, 0, 5))]
    return _with_line_ids(
        rng,
        [
            (
                turbine,
                rng.choice(
                    [
                        f"{t:%m/%d/%Y %H:%M}",
                        f"{t.month}/{t.day}/{t.year} {t.hour}:{t:%M}",
                    ]
                ),
                rng.choice([None, *range(2**53, 2**53 + 8)]),
                rng.choice([None, 0, 0, 0, 17]),
                *(
                    None if (turbine, name) == (2, "stator_temp") else _value(rng)
                    for name in FEATURES
                ),
                rng.choice(_TEXTS),
            )
            for turbine, t in turbine_times
        ],
    )


def _make_status_lines(rng: random.Random) -> list[tuple]:
    start_times = {
        **_START_TIMES,
        -3: datetime(2014, 4, 28),
        5: datetime(1970, 1, 3),
        8: datetime(2014, 1, 5),
    }
    del start_times[2**40]
    steps = [0, 1, 2, 5, 5, 15, 600, 2400, -4, -300]
    codes = [None, 0, 0, 0, 1, 1, 2, 128, 604, -129, 2**31 - 1]
    return _with_line_ids(
        rng,
        [
            (
                turbine,
                f"{t.day}/{t:%m/%Y} {t.hour}:{t:%M:%S}",
                *rng.choices(codes, k=2),
                rng.choice(_TEXTS),
            )
            for turbine, start in start_times.items()
            for t in _walk(rng, start, 700 if turbine == 1 else 120, steps)
        ],
    )


def _make_fault_lines(rng: random.Random) -> list[tuple]:
    start_times = {**_START_TIMES, 9: datetime(2014, 11, 2)}
    del start_times[2**40]
    steps = [0, 1, 5, 5, 10, 300, 300, 900] * 3 + [21600, 21605, 21610, 30000, -20000]
    lines = _with_line_ids(
        rng,
        [
            (turbine, f"{t:%Y-%m-%d %H:%M:%S}", rng.choice(_CODES))
            for turbine, start in start_times.items()
            for t in _walk(rng, start + timedelta(hours=3), 90, steps)
        ],
    )
    return lines + lines[::5] + [lines[3]] * 200


def _make_records(rng: random.Random) -> list[tuple]:
    records = []
    for turbine, start in _START_TIMES.items():
        times = {*_walk(rng, start - timedelta(hours=1), 60, [600] * 9 + [300, 3000])}
        times |= {
            start + timedelta(seconds=offset)
            for offset in (7, 299.999999, 300.000001, 60000.5)
        }
        for time in sorted(times):
            for sensor in (*SENSORS, "Ambient_Temp", "oil_level"):
                if rng.random() > 0.02 and (turbine, sensor) != (6, "logger_time"):
                    is_text = sensor == "control_mode"
                    values = (
                        (None, rng.choice(_TEXTS)) if is_text else (_value(rng), None)
                    )
                    records.append((turbine, sensor, time, *values))
    return [*records, (10, "oil_level", datetime(2014, 6, 1), 1.0, None)]


def _predictions(rng: random.Random) -> list[tuple]:
    probabilities = [None, float("nan"), 0.0, 0.25, 0.5, 0.5, 0.75, 1.0]
    row_counts = {1: 50, 2: 24, -3: 200, 6: 30}
    return [
        (turbine, time, rng.choice([*probabilities, rng.random()]))
        for turbine, count in row_counts.items()
        for time in _walk(rng, _START_TIMES[turbine], count, [600, 600, 600, 1200])
    ] + [(11, datetime(2014, 3, 9, 2, 30, 0, 999999), 0.5)]


def _make_forest(rng: random.Random) -> list[tuple]:
    """Build node rows for five full trees of depth three and one single-leaf tree."""
    nodes = [(5, 0, "", 0.0, -1, -1, 3, 4)]
    for tree in range(5):
        counts = {
            leaf: (rng.randrange(30), rng.randrange(1, 30)) for leaf in range(7, 15)
        }
        nodes += [(tree, leaf, "", 0.0, -1, -1, *counts[leaf]) for leaf in counts]
        for node in reversed(range(7)):
            left, right = 2 * node + 1, 2 * node + 2
            counts[node] = tuple(map(sum, zip(counts[left], counts[right])))
            split_rule = rng.choice(FEATURES), rng.choice([2.5, 5.0, 7.5])
            nodes.append((tree, node, *split_rule, left, right, *counts[node]))
    return nodes
