"""Test column expressions on hand-written cases. The unparseable inputs are synthetic."""

import csv
import io
import math
from datetime import datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellkpi.functions import rules
from cellkpi.functions.csv_text import split_fields
from cellkpi.functions.draws import standard_normal, uniform
from cellkpi.functions.numeric import clip, quantile_bucket, round_numeric
from cellkpi.functions.timestamps import parse_timestamp, start_of_hour
from cellkpi.operators.calls import infer_timestamps
from cellkpi.runtime.local import create_local_dataframe


def evaluate_expression(spark, expression, schema, inputs):
    """Return a dict mapping each input (a row tuple or a scalar) to the expression's result."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    results = create_local_dataframe(spark, rows, schema).select(expression).collect()
    return {input_value: result for input_value, (result,) in zip(inputs, results)}


def test_parses_only_supported_timestamp_formats(spark):
    cases = {
        "2022-03-01 17:46:53": datetime(2022, 3, 1, 17, 46, 53),
        " 2022-03-01T17:46 ": datetime(2022, 3, 1, 17, 46),
        "2022-03-01 17:46:53.25": datetime(2022, 3, 1, 17, 46, 53, 250_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "3/1/2022 7:46": datetime(2022, 3, 1, 7, 46),
        "03/01/99 07:46:01": datetime(2099, 3, 1, 7, 46, 1),
        "13/01/2022 07:46:01": datetime(2022, 1, 13, 7, 46, 1),
    }
    unparseable = [
        *(
            None,
            "",
            "junk",
            "17:46:53",
            "1 Mar 2022",
            "2022-3-1",
            "2023-02-29",
            "13/01/22",
        ),
        *("2022-03-01 24:00", "2022-03-01 7:46", "2022-03-01 17:46:60", "3/1/2022 7:"),
        *(
            "2022-03-01 17:46:53.1234567",
            "2022-03-01 17:46:53Z",
            "2022-03-01\n",
            "0000-01-01",
        ),
    ]
    cases |= dict.fromkeys(unparseable)
    assert (
        evaluate_expression(spark, parse_timestamp("text"), "text string", list(cases))
        == cases
    )


def test_infers_timestamp_formats(spark):
    cases = {
        "1 Feb 2024 07:50:29": datetime(2024, 2, 1, 7, 50, 29),
        " February 1, 2024 12:26 ": datetime(2024, 2, 1, 12, 26),
        "Thursday, the 1st of August 2024 at 3pm": datetime(2024, 8, 1, 15),
        "Thu Feb  1 07:50:29 2024": datetime(2024, 2, 1, 7, 50, 29),
        "Thu, 01 Feb 2024 07:50:29 GMT": datetime(2024, 2, 1, 7, 50, 29),
        "Sept. 3 2024 12:05 a.m.": datetime(2024, 9, 3, 0, 5),
        "01-FEB-24": datetime(2024, 2, 1),
        "01Feb2024": datetime(2024, 2, 1),
        "2/1/2024 12:30 PM": datetime(2024, 2, 1, 12, 30),
        "2.1.2024": datetime(2024, 2, 1),
        "13/01/22": datetime(2022, 1, 13),
        "2024/2/1 7:05": datetime(2024, 2, 1, 7, 5),
        "2024-02-01T07:50:29.123456789+05:30": datetime(2024, 2, 1, 7, 50, 29, 123_456),
        "20240201T075029Z": datetime(2024, 2, 1, 7, 50, 29),
        "20240201": datetime(2024, 2, 1),
    }
    unparseable = [
        None,
        "no fix",
        "17:46:53",
        "46:53.2",
        "March 2024",
        "30 Feb 2024",
        "3/5/2024 7:",
    ]
    inputs = [*cases, *unparseable, "1 Feb 2024 25:00", "2024-02-01"]
    inferred = infer_timestamps(
        create_local_dataframe(spark, zip(inputs), "ts_text string")
    ).collect()
    assert {
        row.ts_text: row.ts for row in inferred if row.parse_method == "guessed"
    } == cases
    assert [row.ts_text for row in inferred if row.parse_method == "listed"] == [
        "2024-02-01"
    ]
    assert all(
        (row.ts is None) == (row.parse_method == "unreadable") for row in inferred
    )
    assert [row.guessed_order for row in inferred[:2]] == [
        "day month year",
        "month day year",
    ]


def test_start_of_hour_preserves_hour_in_session_dst_gap(spark):
    cases = {datetime(2024, 3, 10, 2, 59, 59): datetime(2024, 3, 10, 2), None: None}
    assert (
        evaluate_expression(spark, start_of_hour("ts"), "ts timestamp_ntz", list(cases))
        == cases
    )


def test_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -0.125: -0.13,
        math.nextafter(1.005, 0): 1.01,
        1e300: 1e300,
        None: None,
    }
    assert (
        evaluate_expression(spark, round_numeric(F.col("x")), "x double", list(cases))
        == cases
    )


def test_clip_preserves_nulls(spark):
    cases = {-1.0: 0.0, 5.0: 5.0, 101.0: 100.0, None: None}
    assert (
        evaluate_expression(spark, clip(F.col("x"), 0, 100), "x double", list(cases))
        == cases
    )


def test_quantile_bucket_assigns_remainder_to_first_buckets(spark):
    cases = {
        (int(position), total): bucket
        for total in [*range(1, 45), 462]
        for bucket, positions in enumerate(
            np.array_split(range(1, total + 1), 10), start=1
        )
        for position in positions
    }
    bucket = quantile_bucket(F.col("position"), F.col("total"))
    assert (
        evaluate_expression(spark, bucket, "position long, total long", list(cases))
        == cases
    )


def test_cause_rules_apply_strict_thresholds_in_priority_order(spark):
    schema = (
        "distance_to_tower double, rsrp_proxy double, interference_type string, sinr_proxy double, "
        "prb_utilization double, call_duration double, attenuation double"
    )
    cases = {
        (7, -101, "Co-channel", 10, 70, 900, 13): "distance",
        (6, -101, "Co-channel", 10, 70, 900, 13): "interference",
        (3, -90, "None", 10, 70, 900, 13): "congestion",
        (3, -90, "Co-channel", 15, 70, 800, 13): "hardware_fault",
        (4, -90, None, 10, 51, 100, 13): "congestion",
        (3, -90, "None", 20, 50, 100, 12): "distance",
        (None,) * 7: "distance",
    }
    assert (
        evaluate_expression(spark, rules.degradation_cause(), schema, list(cases))
        == cases
    )


def test_health_labels_and_handover_buckets(spark):
    labels = {
        (-101, 14, 70, 0.9): "Poor coverage zone",
        (None, 14, 61, 0.9): "Congested tower",
        (-101, 15, None, 0.61): "High mobility zone",
        (-100, 14, 60, 0.6): "Healthy tower",
    }
    label = rules.health_label(*map(F.col, "abcd"))
    assert (
        evaluate_expression(
            spark, label, "a double, b double, c double, d double", list(labels)
        )
        == labels
    )
    buckets = {
        0.29: "Low (<30%)",
        0.3: "Medium (30-60%)",
        0.6: "High (>60%)",
        None: "High (>60%)",
    }
    assert (
        evaluate_expression(
            spark, rules.handover_bucket(F.col("x")), "x double", list(buckets)
        )
        == buckets
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(' a,"\\é'), min_size=2), min_size=20, max_size=40),
    st.booleans(),
)
def test_split_fields_round_trips_quoted_csv(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines = buffer.getvalue().splitlines()
    fields = evaluate_expression(
        spark, split_fields(F.col("line")), "line string", lines
    )
    assert fields == dict(zip(lines, records))


def test_random_samples_are_uncorrelated_with_expected_moments(spark):
    columns = [uniform("id", "a"), uniform("id", "b"), uniform("id", "a", seed=1)]
    samples = np.array(
        spark.range(20_000).select(*columns, standard_normal("id", "a")).collect()
    )
    with_lead = np.column_stack([samples[:-1], samples[1:, 0]])
    assert np.abs(np.corrcoef(with_lead.T) - np.eye(5)).max() < 0.03
    assert np.allclose(samples.mean(axis=0), [0.5, 0.5, 0.5, 0], atol=0.02)
    assert np.allclose(samples.var(axis=0), [1 / 12, 1 / 12, 1 / 12, 1], rtol=0.03)
