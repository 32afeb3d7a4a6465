"""Synthetic edge-case tables for the tests, including deliberately malformed text.

The data is skewed: one user, tower, operator, cell and set of measures each account for a third of
their table. Values have low cardinality, so ties are common, and timestamps span the start of US
daylight saving time.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cellkpi import schemas
from tests.support import DEFAULT_READING, write_table

START_TIME = datetime(2024, 3, 8)
CAUSES = ("congestion", "distance", "distance", "hardware_fault", "interference")
EDGE_CASE_TEXTS = ("urban", "Urban", "urban ", "", "None", 'é, "so"\nsaid', None)

MEASURE_VALUES = {
    "rsrp_proxy": (-120.5, -101.0, -100.0, -90.25, -70.0),
    "sinr_proxy": (-3.0, 14.5, 15.0, 22.125, 30.0),
    "prb_utilization": (0.0, 50.0, 55.5, 60.0, 100.0),
    "handover_rate": (0.125, 0.3, 0.5, 0.6, 1.0),
    "distance_to_tower": (0.0, 3.5, 4.0, 6.0, 9.75),
    "call_duration": (0.0, 120.0, 800.0, 801.0, 1800.0),
    "attenuation": (0.5, 6.0, 12.0, 12.5, 20.0),
}

TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    " %Y-%m-%dT%H:%M ",
    "%Y-%m-%d %H:%M:%S.000123",
    "%Y-%m-%d",
    "%m/%d/%Y %H:%M",
    "%m/%d/%y %H:%M:%S",
    "%d/%m/%Y %H:%M",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "NA",
    "2024-02-30",
    "0000-01-01",
    "17:46:53",
    "3/5/2024 24:00",
    "1 Mar 2024",
)

CALL_FILES = {
    "plain.csv": [
        "Timestamp,User ID,SNR,Environment",
        "2024-03-10 02:30:00,1,2.5,urban",
        "",
        "3/1/24 7:05,+7,-.5e1, home ",
        "junk,2,3,None",
        "2024-03-11,3",
        "2024-03-11,3,4,open,extra",
        "Timestamp,User ID,SNR,Environment",
        "2024-03-11,1.0,4,open",
        "2024-03-11,9223372036854775808,4,open",
        "2024-03-11,4, 4,open",
        "2024-03-11,4,Infinity,open",
        "2024-03-11,4,1d,open",
        ",,,",
    ],
    "quoted.csv": [
        '"Notes","Tower ID","Call Type","Timestamp",Spare',
        '"a, b","12","say ""hi"", twice","13/03/2024",',
        '"' + "long, " * 5000 + '",NA,"",2024-03-12T01:02,"null"',
    ],
    "header_only.csv": ["Timestamp,SNR"],
    "unrelated.csv": ["a", "1", "99999999999999999999"],
}


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every table that the jobs read."""
    rng = Random(7)
    _write_raw_sources(data_dir, rng)
    _write_warehouse(data_dir, rng)
    trees = [{"cause": cause, "nodes": random_tree(rng, 4)} for cause in CAUSES * 2]
    single_leaf_tree = {"cause": "congestion", "nodes": random_tree(rng, 0)}
    write_table(data_dir, schemas.CAUSE_MODEL, [*trees, single_leaf_tree])
    _write_traced_calls(data_dir, rng)


def random_tree(rng: Random, max_depth: int) -> list[dict]:
    """Return the nodes of a random tree whose split thresholds equal values in the readings."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {"cover": rng.randint(1, 9) / 2, "leaf_value": rng.randint(-4, 4) / 4}
        )
        if remaining_depth and (not node_index or rng.random() < 0.7):
            feature = rng.choice(schemas.MEASURES[:-1])
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": feature,
                "threshold": rng.choice(MEASURE_VALUES[feature]),
                "left_node": left,
                "right_node": right,
                "null_goes_left": rng.random() < 0.5,
                "gain": float(rng.randint(1, 50)),
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def _skewed_choice(rng: Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_timestamp(rng: Random) -> datetime:
    return START_TIME + timedelta(minutes=30 * rng.randrange(2 * 24 * 7))


def _random_cell(rng: Random) -> dict:
    cell = {
        "radio": rng.choice(("GSM", "LTE", None)),
        "mcc": 404,
        "mnc": rng.choice((1, 2, 3, 9, None)),
        "lac": rng.choice((1, None)),
        "cid": rng.randrange(4),
    }
    return _skewed_choice(
        rng, {"radio": "GSM", "mcc": 404, "mnc": 1, "lac": 1, "cid": 1}, [cell]
    )


def _place(rng: Random) -> tuple:
    coordinates = (77.0, 77.1, -0.1, 0.0, 90.0, 181.0, None)
    ranges_m = (500, 500, 777, 9001, None)
    return rng.choice(coordinates), rng.choice(coordinates), rng.choice(ranges_m)


def _write_raw_sources(data_dir: Path, rng: Random) -> None:
    def make_call(index: int) -> dict:
        valid_ts_text = _random_timestamp(rng).strftime(rng.choice(TIME_FORMATS))
        measures = (
            "signal_dbm",
            "snr",
            "call_duration",
            "distance_to_tower",
            "attenuation",
        )
        values = (-999.0, -1.0, 8.5, 900.0, math.nan, None)
        return {
            "src_ord": 3 * index - 50,
            "ts_text": (
                valid_ts_text if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
            ),
            "user_id": _skewed_choice(rng, 7, (*range(40), None)),
            "source_tower_id": rng.choice((1, 1, 2, 3, None)),
            **{name: rng.choice(values) for name in measures},
            **{
                name: rng.choice(EDGE_CASE_TEXTS)
                for name in ("environment_type", "call_type")
            },
        }

    def make_tower_record() -> dict:
        lon, lat, range_m = _place(rng)
        updated_at = rng.choice((START_TIME, START_TIME + timedelta(days=1), None))
        location = {
            "lon": rng.choice((lon, lon, math.nan)),
            "lat": lat,
            "range_m": range_m,
        }
        return {
            **_random_cell(rng),
            **location,
            "updated_at": updated_at,
            "samples": 3,
            "avg_signal": 0,
        }

    write_table(
        data_dir,
        schemas.CALLS,
        [make_call(index) for index in rng.sample(range(600), 600)],
    )
    for table in schemas.TOWER_FILES:
        write_table(data_dir, table, [make_tower_record() for _ in range(120)])
    operator_codes = [
        (404, 1, "Éclair", "North"),
        (404, 1, "Zed", "North"),
        (404, 2, None, "South"),
        (404, 2, "Zed", "South"),
        (404, 3, "Zed", None),
        (404, 3, "Zed", None),
        (404, None, "zed ", "North"),
        (405, 1, "Idle", "West"),
    ]
    write_table(
        data_dir,
        schemas.OPERATOR_CODES,
        _rows_to_records(schemas.OPERATOR_CODES, operator_codes),
    )
    interference_types = (
        None,
        "None",
        "Adjacent",
        "adjacent",
        "Co-channel ",
        "Adjacent",
    )
    bandwidths = (1e4, 5e6, 1e7, 4e7, math.nan, None)
    signals = [
        {
            "interference_type": rng.choice(interference_types),
            "bandwidth": rng.choice(bandwidths),
        }
        for _ in range(90)
    ]
    write_table(data_dir, schemas.RF_SIGNALS, signals)
    lines = [
        (name, line) for name, file_lines in CALL_FILES.items() for line in file_lines
    ]
    write_table(
        data_dir, schemas.CALL_LINES, _rows_to_records(schemas.CALL_LINES, lines)
    )


def _write_traced_calls(data_dir: Path, rng: Random) -> None:
    def make_traced_call(call: dict) -> dict:
        return {
            **call,
            "environment_type": rng.choice((*EDGE_CASE_TEXTS, "tunnel", "ferry")),
            "tower_id": _skewed_choice(rng, 3, (None, None, None, 1, 70, 999)),
            "bandwidth": rng.choice((None, math.nan, 0.0, 1e3, 3e6, 9e7)),
            "interference_type": rng.choice((None, None, "None", "odd ")),
        }

    calls = pq.read_table(data_dir / "calls.parquet").to_pylist()
    write_table(data_dir, schemas.TRACED_CALLS, map(make_traced_call, calls))


def _write_warehouse(data_dir: Path, rng: Random) -> None:
    def make_reading(index: int) -> dict:
        measures = {name: rng.choice(values) for name, values in MEASURE_VALUES.items()}
        if rng.random() < 0.2:
            measures[
                rng.choice([name for name in measures if name != "handover_rate"])
            ] = None
        measures["degradation_cause"] = rng.choice(CAUSES)
        return {
            **_skewed_choice(rng, DEFAULT_READING, [measures]),
            "reading_id": 2 * index,
            "ts": _random_timestamp(rng),
            "tower_id": _skewed_choice(rng, 3, range(60)),
            "operator_id": _skewed_choice(rng, 1, range(1, 6)),
            "date_id": rng.randrange(1, 11),
            "env_id": rng.randrange(1, 9),
            "interference_type": rng.choice((None, "None", "none", "Adjacent")),
            "call_type": rng.choice(EDGE_CASE_TEXTS),
        }

    readings = [make_reading(index) for index in rng.sample(range(600), 600)]
    singleton_row = {
        **DEFAULT_READING,
        "ts": START_TIME,
        "tower_id": 70,
        "operator_id": 6,
    }
    null_signal_row = {
        **singleton_row,
        "tower_id": 71,
        "operator_id": 7,
        "rsrp_proxy": None,
        "sinr_proxy": None,
    }
    later_row = {**null_signal_row, "ts": START_TIME + timedelta(days=4)}
    readings += [
        {**row, "reading_id": 2001 + n}
        for n, row in enumerate((singleton_row, null_signal_row, later_row))
    ]
    write_table(data_dir, schemas.READINGS, readings)

    operators = [
        ("Zed", "North"),
        ("Zed", "South"),
        ("Éclair", "North"),
        ("Unknown", "Unknown"),
    ]
    towers = [
        (*_random_cell(rng).values(), *_place(rng), *rng.choice(operators))
        for _ in range(70)
    ]
    days = [date(2024, 3, day) for day in rng.sample(range(1, 10), 9)]
    dimensions = {
        schemas.TOWERS: towers,
        schemas.OPERATORS: operators,
        schemas.DATES: [(day, 12, day.strftime("%A")) for day in days],
        schemas.ENVIRONMENTS: [(text,) for text in EDGE_CASE_TEXTS],
    }
    for table, rows in dimensions.items():
        write_table(data_dir, table, _rows_to_records(table, rows))


def _rows_to_records(table: schemas.Table, rows: list[tuple]) -> list[dict]:
    """Convert tuples to dicts. Each tuple must hold every column except the table's key."""
    return [dict(zip(table.schema.names[1:], row, strict=True)) for row in rows]
