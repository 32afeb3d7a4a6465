"""Test reports against hand-computed results and approximate aggregates against exact counts."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from cellkpi.plans.reports import dashboard, network, towers
from cellkpi.plans.star.mobility import approx_users_per_tower
from cellkpi.schemas import CALLS, CAUSE_COLUMN, DATES, ENVIRONMENTS, OPERATORS, TOWERS
from cellkpi.statements import load_statement
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_tuples,
    write_readings,
    write_table,
)

MIDNIGHT = datetime(2024, 1, 1)
ONE_AM = datetime(2024, 1, 1, 1)

EXPECTED_REPORT_ROWS = {
    network.operator_cause_mix: [
        ("A", "distance", 2, 66.67),
        ("A", "congestion", 1, 33.33),
        ("B", "congestion", 2, 100.0),
    ],
    network.environment_quality: [
        ("urban", 2, -106.0, 7.5, 3.0, "congestion"),
        (None, 3, -85.0, 21.67, 3.0, "congestion"),
    ],
    network.weekday_trend: [
        ("Friday", 3, 15.0, 46.67, None),
        ("Monday", 2, 17.5, 60.0, 15.0),
    ],
    network.circle_hotspots: [
        ("North", "A", 2, 0, 1, 1, 0),
        ("North", "B", 2, 0, 2, 0, 0),
        ("South", "A", 1, 0, 0, 1, 0),
    ],
    dashboard.geo_cause_feed: [
        (1, "congestion", 10.1, -0.1, "A", "North", 1),
        (1, "distance", 10.1, -0.1, "A", "North", 1),
        (2, "distance", 10.2, -0.25, "A", "North", 1),
        (3, "congestion", 91.0, 5.0, "B", "North", 2),
        (4, None, 0.0, 0.0, "B", "South", 0),
    ],
    dashboard.geo_heatmap_grid: [
        (10.0, -0.25, 2, 3, -292 / 3, "distance"),
        (0.0, 0.0, 1, 0, None, None),
    ],
    towers.tower_scorecard: [
        (1, 2, -106.0, 7.5, 30.0, 0.5, "congestion", 1, "Poor coverage zone"),
        (2, 1, -80.0, 20.0, 50.0, 0.75, "distance", 4, "High mobility zone"),
        (3, 2, -90.0, 22.5, 75.0, 0.25, "congestion", 2, "Congested tower"),
        (9, 1, -90.0, 15.0, 10.0, 0.5, "interference", 2, "Healthy tower"),
    ],
    towers.tower_drop_risk: [
        (1, 2, 0.53, 0.54, ONE_AM),
        (2, 1, 0.4, 0.4, MIDNIGHT),
        (3, 2, 0.5, 0.52, MIDNIGHT),
        (9, 1, 0.26, 0.26, MIDNIGHT),
    ],
    towers.handover_congestion_correlation: [("North", 3, 0.5, 0.5, -1.0)],
}


@pytest.fixture(scope="module")
def tiny_star(tmp_path_factory) -> str:
    """Write a star schema with five readings that match the dimensions and one with orphaned keys."""
    data_dir = tmp_path_factory.mktemp("tiny")
    tower_rows = [
        (10.1, -0.1, "A", "North"),
        (10.2, -0.25, "A", "North"),
        (91.0, 5.0, "B", "North"),
        (0.0, 0.0, "B", "South"),
    ]
    for table, columns, rows in (
        (
            OPERATORS,
            "operator_name circle",
            [("A", "North"), ("A", "South"), ("B", "North")],
        ),
        (ENVIRONMENTS, "environment_type", [("urban",), (None,), ("open",)]),
        (DATES, "day_of_week", [("Friday",), ("Monday",), ("Friday",)]),
        (TOWERS, "latitude longitude operator_name circle", tower_rows),
    ):
        write_table(data_dir, table, [dict(zip(columns.split(), row)) for row in rows])
    columns = "tower_id operator_id date_id env_id ts rsrp_proxy sinr_proxy prb_utilization".split()
    readings = [
        (1, 1, 1, 1, MIDNIGHT, -110.0, 5.0, 20.0, 0.25, "distance"),
        (1, 1, 2, 1, ONE_AM, -102.0, 10.0, 40.0, 0.75, "congestion"),
        (2, 2, 3, 2, MIDNIGHT, -80.0, 20.0, 50.0, 0.75, "distance"),
        (3, 3, 3, 2, MIDNIGHT, None, 20.0, 70.0, 0.25, "congestion"),
        (3, 3, 2, 2, ONE_AM, -90.0, 25.0, 80.0, 0.25, "congestion"),
        (9, 9, 9, 9, MIDNIGHT, -90.0, 15.0, 10.0, 0.5, "interference"),
    ]
    columns += ["handover_rate", CAUSE_COLUMN]
    return write_readings(data_dir, [dict(zip(columns, row)) for row in readings])


@pytest.mark.parametrize("report", EXPECTED_REPORT_ROWS)
def test_report_matches_expected_rows(spark, tiny_star, report):
    is_sorted = report.__module__ == network.__name__
    assert_same_rows(
        collect_tuples(report(spark, tiny_star)),
        EXPECTED_REPORT_ROWS[report],
        ordered=is_sorted,
    )


def test_towers_are_ranked_on_unrounded_means(spark, tmp_path):
    rsrp_values = [-90.0, -100.001, None, -100.004, -100.001]
    records = [
        {"tower_id": tower_id, "rsrp_proxy": rsrp}
        for tower_id, rsrp in enumerate(rsrp_values)
    ]
    report = network.worst_towers(spark, write_readings(tmp_path, records)).collect()
    assert [(row.tower_id, row.avg_rsrp, row.worst_signal_rank) for row in report] == [
        (3, -100.0, 1),
        (1, -100.0, 2),
        (4, -100.0, 2),
        (0, -90.0, 4),
        (2, None, 5),
    ]


def test_deciles_are_computed_before_limit(spark, tmp_path):
    records = [
        {"prb_utilization": utilization}
        for utilization in [None] * 40 + [n / 5 for n in range(462)]
    ]
    report = network.most_congested_readings(spark, write_readings(tmp_path, records))
    assert [row.congestion_decile for row in report.collect()] == [1] * 47 + [2] * 3


def test_control_charts_flag_only_outlier_day(spark, tmp_path):
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(30)]
    records = [{"ts": day, "sinr_proxy": 0.0 if day.day == 9 else 20.0} for day in days]
    records += [{"ts": day, "sinr_proxy": 0.1, "tower_id": 2} for day in days]
    source = write_readings(tmp_path, records)
    network_outliers = (
        dashboard.sinr_control_chart(spark, source).where("out_of_control").collect()
    )
    assert [row.full_date.day for row in network_outliers] == [9]
    tower_outliers = (
        dashboard.tower_control_charts(spark, source).where("out_of_control").collect()
    )
    assert [(row.tower_id, row.full_date.day) for row in tower_outliers] == [(1, 9)]


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    network.most_congested_readings(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "TakeOrderedAndProject" in plan
        and "PushedFilters: [IsNotNull(prb_utilization)]" in plan
    )
    assert "degradation_cause" not in plan
    assert "Coalesce" not in get_physical_plan(
        network.approx_congestion_bounds(spark, small_data)
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_approx_congestion_bounds_are_within_rank_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    readings = pd.read_parquet(f"{source}/wh_readings.parquet").dropna(
        subset="prb_utilization"
    )
    groups = {None: readings, **dict(list(readings.groupby("operator_id")))}
    bounds = network.approx_congestion_bounds(spark, source).collect()
    assert {row[:2] for row in bounds} == {
        (key, n) for key in groups for n in range(10, 100, 10)
    }
    for operator_id, percentile, count, bound in bounds:
        utilization = groups[operator_id].prb_utilization
        rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(utilization)
        assert (
            (utilization < bound).sum() - tolerance
            <= rank
            <= (utilization <= bound).sum() + tolerance
        )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_approx_users_per_tower_is_within_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    exact_counts = connect_duckdb(source).sql(
        f"""SELECT source_tower_id, count(*), count(DISTINCT user_id)
            FROM ({load_statement("clean_calls")}) WHERE source_tower_id IS NOT NULL GROUP BY ALL"""
    )
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.03))
        for row in sorted(exact_counts.fetchall())
    ]
    assert sorted(approx_users_per_tower(spark, source).collect()) == expected


def test_tower_with_only_null_user_ids_has_zero_users(spark, tmp_path):
    source = write_table(
        tmp_path, CALLS, [{"ts_text": "2024-01-01", "source_tower_id": 5}] * 2
    )
    assert approx_users_per_tower(spark, source).collect() == [(5, 2, 0)]
