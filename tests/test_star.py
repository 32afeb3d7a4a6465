"""Tests for the star schema build, its random imputation, and the refresh from raw sources."""

import math
import re
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cellkpi.operators.calls import clean, with_prb_utilization, with_tower
from cellkpi.operators.impute import impute_category, impute_foreign_key, impute_numeric
from cellkpi.plans import refresh
from cellkpi.plans.ingest.calls import parse_free_form_timestamps
from cellkpi.plans.ingest.profiles import profile_raw_sources
from cellkpi.plans.star import features
from cellkpi.plans.star.build import build_star_schema
from cellkpi.plans.star.towers import upsert_towers
from cellkpi.plans.star.warehouse import check_warehouse_keys
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CALL_HEADERS, CALLS, RAW_HEADERS, RAW_SOURCES, STAR_TABLES
from cellkpi.sources.tables import Source, read_table
from cellkpi.statements import load_statement
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    write_table,
)


def copy_star_schema_to_warehouse(star_dir: Path, target_dir: Path) -> str:
    """Copy a built star schema using the table names that the SQL statements expect."""
    target_dir.mkdir()
    for table in STAR_TABLES:
        pq.write_table(
            pq.read_table(star_dir / table.name),
            target_dir / f"{table.other_name}.parquet",
        )
    return str(target_dir)


def test_sampled_bandwidth_follows_clamped_normal_distribution(spark, medium_data):
    sampled = features.sample_call_bandwidth(spark, medium_data).toPandas()
    donor = pd.read_parquet(f"{medium_data}/rf_signals.parquet").bandwidth
    assert np.allclose(
        sampled[["donor_mean", "donor_stddev"]], [donor.mean(), donor.std()]
    )
    assert (sampled.bandwidth.min(), sampled.bandwidth.max()) == (50_000, 20_000_000)
    normal = NormalDist(donor.mean(), donor.std())
    for threshold in np.linspace(50_000, 19_999_999, 50):
        cdf_error = (sampled.bandwidth <= threshold).mean() - normal.cdf(threshold)
        assert abs(cdf_error) < 2.5 / math.sqrt(len(sampled))


def test_sampled_interference_and_towers_match_donor_distributions(spark, medium_data):
    sampled_types = (
        features.draw_interference_types(spark, medium_data)
        .toPandas()
        .interference_type
    )
    tolerance = 2.5 / math.sqrt(len(sampled_types))
    donor = pd.read_parquet(
        f"{medium_data}/rf_signals.parquet"
    ).interference_type.fillna("None")
    expected = pytest.approx(
        donor.value_counts(normalize=True).to_dict(), abs=tolerance
    )
    assert sampled_types.value_counts(normalize=True).to_dict() == expected
    tower_ids = np.sort(
        features.assign_call_towers(spark, medium_data).toPandas().tower_id
    )
    assert (
        len(tower_ids) == len(sampled_types)
        and 1 <= tower_ids[0]
        and tower_ids[-1] <= 3_000
    )
    assert (
        np.abs(np.arange(len(tower_ids)) / len(tower_ids) - tower_ids / 3_000).max()
        < tolerance
    )


def test_impute_category_handles_high_cardinality(spark, as_if_large):
    donor_df = spark.range(9_000).selectExpr(
        "if(id < 3000, 'common', string(id)) AS kind"
    )
    counts = Counter(
        impute_category(spark.range(6_000), donor_df, "kind", "id").toPandas().kind
    )
    assert counts.total() == 6_000 and None not in counts
    assert counts["common"] == pytest.approx(2_000, abs=150)
    assert len(counts) == pytest.approx(6_000 * (1 - math.exp(-2 / 3)), rel=0.05)


def test_imputation_preserves_existing_values_and_handles_empty_donors(spark):
    records = [(1, 7.0, "kept", 9), (2, math.nan, None, None)]
    df = create_local_dataframe(
        spark, records, "id long, x double, kind string, ref long"
    )
    donor_df = create_local_dataframe(
        spark, [(3.0, "given", 1)] * 2, "x double, kind string, ref long"
    )
    for donor, expected_row in (
        (donor_df, (2, 3.0, "given", 1)),
        (donor_df.limit(0), (2, None, None, None)),
    ):
        imputed_df = impute_numeric(df, donor, "x", "id", (0, 10)).select(*df.columns)
        imputed_df = impute_category(imputed_df, donor, "kind", "id")
        imputed_df = impute_foreign_key(imputed_df, donor.limit(1), "ref", "id")
        assert sorted(collect_tuples(imputed_df)) == [(1, 7.0, "kept", 9), expected_row]


def test_prb_utilization_is_normalized_by_max_duration_and_bandwidth(spark):
    def compute_utilization(calls):
        df = create_local_dataframe(
            spark, calls, "call_duration double, bandwidth double"
        )
        return [row.prb_utilization for row in with_prb_utilization(df).collect()]

    calls = [
        (100, 1e6),
        (50, 5e5),
        (-90, 5e5),
        (None, 1e6),
        (math.nan, 1e6),
        (10, None),
    ]
    assert compute_utilization(calls) == [70, 50, 0, None, None, None]
    assert compute_utilization([(0, 1e6), (-1, 1e6)]) == [None, None]


def test_timestamp_format_inference_retains_calls_with_month_names(spark, awkward_data):
    calls_df = read_table(spark, awkward_data, CALLS)
    recovered_count = (
        clean(calls_df, guess_formats=True).count() - clean(calls_df).count()
    )
    assert recovered_count == calls_df.where("ts_text = '1 Mar 2024'").count() > 0


def test_free_form_timestamp_parsing_reports_parse_method(spark, tmp_path):
    raw_timestamps = [
        "2024-03-01 07:05",
        "March 2, 2024 7:05 pm",
        "13.03.2024",
        "junk",
        None,
    ]
    source = write_table(
        tmp_path, CALLS, [{"ts_text": text} for text in raw_timestamps]
    )
    assert [
        row[2:]
        for row in sorted(collect_tuples(parse_free_form_timestamps(spark, source)))
    ] == [
        (datetime(2024, 3, 1, 7, 5), "listed", None),
        (datetime(2024, 3, 2, 19, 5), "guessed", "month day year"),
        (datetime(2024, 3, 13), "guessed", "day month year"),
        *[(None, "unreadable", None)] * 2,
    ]


def test_star_schema_is_consistent_with_component_jobs(
    spark, awkward_data, as_if_large, tmp_path
):
    fact_df = build_star_schema(spark, awkward_data, str(tmp_path / "star"))
    conn = connect_duckdb(awkward_data)
    feature_jobs = {
        "loads": features.estimate_prb_utilization,
        "kinds": features.draw_interference_types,
        "links": features.assign_call_towers,
    }
    for name, job in feature_jobs.items():
        conn.register(name, job(spark, awkward_data).toArrow())
    unlabeled_df = fact_df.drop("degradation_cause")
    expected_sql = f"""
        SELECT {", ".join(unlabeled_df.columns)} FROM (
            SELECT * REPLACE (coalesce(handover_rate, 0) AS handover_rate)
            FROM ({load_statement("clean_calls")}) c
            JOIN loads USING (src_ord) JOIN kinds USING (src_ord) JOIN links USING (src_ord)
            LEFT JOIN ({load_statement("user_handover_rates")}) USING (user_id)
            JOIN ({load_statement("build_dim_date")}) ON full_date = ts::DATE
            JOIN ({load_statement("build_dim_environment")}) e
                ON c.environment_type IS NOT DISTINCT FROM e.environment_type
        )"""
    assert_same_rows(collect_tuples(unlabeled_df), conn.sql(expected_sql).fetchall())

    output = Output(spark, str(tmp_path / "star"))
    for dimension in ("dim_tower", "dim_operator", "dim_date", "dim_environment"):
        assert_matches_statement(
            output.read(dimension), f"build_{dimension}", awkward_data
        )
    assert set(
        check_warehouse_keys(spark, output.folder).toPandas().orphan_readings
    ) == {0}
    warehouse_conn = connect_duckdb(
        copy_star_schema_to_warehouse(tmp_path / "star", tmp_path / "stored")
    )
    assert not any(
        row[-1]
        for row in warehouse_conn.sql(
            load_statement("label_degradation_causes")
        ).fetchall()
    )
    matching_operator_sql = (
        "FROM wh_readings NATURAL JOIN wh_towers NATURAL JOIN wh_operators"
    )
    assert len(warehouse_conn.sql(matching_operator_sql)) == fact_df.count()
    cause_counts = Counter(row.degradation_cause for row in fact_df.collect())
    assert {
        row[0]: row[1] for row in collect_tuples(output.read("cause_counts"))
    } == cause_counts
    shares_df = output.read("interference_shares")
    assert_same_rows(
        collect_tuples(shares_df),
        conn.sql(load_statement("interference_distribution")).fetchall(),
    )


def test_measure_columns_are_shuffled_once_without_broadcast_joins(
    spark, small_data, as_if_large, monkeypatch
):
    def get_exchange_outputs(node) -> list[str]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        node_outputs = (
            [node.output().toString()] if node.nodeName() == "Exchange" else []
        )
        return node_outputs + [
            columns for child in children for columns in get_exchange_outputs(child)
        ]

    exchanges, original_write = [], Output.table

    def record_and_write(self, name, df):
        if name == "fact_rf_readings":
            exchanges.extend(
                get_exchange_outputs(
                    df._jdf.queryExecution().executedPlan().initialPlan()
                )
            )
        return original_write(self, name, df)

    monkeypatch.setattr(Output, "table", record_and_write)
    build_star_schema(spark, small_data)
    measure_exchanges = [
        cols
        for cols in exchanges
        if re.search("proxy|duration|bandwidth|call_type", cols)
    ]
    assert len(measure_exchanges) == 1 < len(exchanges)


def test_build_preserves_known_towers_bandwidths_and_interference(spark, awkward_data):
    source = Source(awkward_data, calls=f"{awkward_data}/traced_calls.parquet")
    fact = (
        build_star_schema(spark, source)
        .toPandas()
        .sort_values("reading_id", ignore_index=True)
    )
    conn = connect_duckdb(awkward_data)
    valid_calls_sql = f"FROM traced_calls SEMI JOIN ({load_statement('clean_calls')}) USING (src_ord) ORDER BY 1"
    calls = conn.sql(valid_calls_sql).df()
    for column in ("tower_id", "interference_type"):
        not_null = calls[column].notna()
        assert (fact[column][not_null] == calls[column][not_null]).all() and fact[
            column
        ].notna().all()
    assert fact.tower_id[calls.tower_id.isna()].nunique() > 100
    assert (fact.operator_id.isna() == (fact.tower_id == 999)).all()
    expected_prb = 70 * calls.call_duration / 900 + 30 * (1 - calls.bandwidth / 9e7)
    assert np.allclose(
        fact.prb_utilization[expected_prb.notna()], expected_prb.dropna().clip(0, 100)
    )


def test_skewed_tower_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    calls_df = spark.range(6_000).selectExpr(
        "id AS src_ord", "if(id % 3 = 0, 7L, NULL) AS tower_id"
    )
    towers_df = spark.range(1, 500).selectExpr(
        "id AS tower_id", "'a' AS operator_name", "'b' circle"
    )
    operators_df = towers_df.limit(1).withColumnRenamed("tower_id", "operator_id")
    joined_df = with_tower(calls_df, towers_df, operators_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.tower_id == 7
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_malformed_numeric_values_are_profiled_and_reported(
    spark, small_data, tmp_path
):
    lines = [
        ",".join([*CALL_HEADERS, "Interference Type"]),
        "2024-01-01,1,2,-90,weak,10,1.5,3,urban,voice,incoming,None",
        "2024-01-02,x,2,-91,12.5,20,NA,3,urban,voice,incoming,None",
    ]
    (tmp_path / "today.csv").write_text("\n".join(lines))
    source = Source(small_data, calls=tmp_path / "*.csv")
    output = Output(spark, f"{tmp_path}/star")
    profile = (
        profile_raw_sources(spark, source).where("source_name = 'calls'").collect()
    )
    stats = {row.column_name: (row.column_type, row.missing_count) for row in profile}
    assert stats["snr"] == stats["user_id"] == ("string", 0)
    assert (stats["signal_dbm"], stats["distance_to_tower"]) == (
        ("bigint", 0),
        ("double", 1),
    )
    fact_df = build_star_schema(spark, source, output.folder).orderBy("reading_id")
    parsed_rows = collect_tuples(fact_df.select("sinr_proxy", "interference_type"))
    assert parsed_rows == [(None, "None"), (12.5, "None")]
    expected = [("calls", "snr", 1, "weak"), ("calls", "user_id", 1, "x")]
    assert_same_rows(collect_tuples(output.read("unreadable_values")), expected)


def test_split_csv_and_parquet_sources_build_same_fact_table(
    spark, small_data, tmp_path, configure
):
    headers = {column: header for header, column in RAW_HEADERS.items()}
    for file_format in ("csv", "parquet"):
        (tmp_path / file_format).mkdir()
    for table in RAW_SOURCES:
        pdf = pd.read_parquet(f"{small_data}/{table.name}.parquet")
        pdf = pdf.sort_values("src_ord") if "src_ord" in pdf else pdf
        pdf = pdf.assign(src_ord=range(1, len(pdf) + 1))
        pdf.sample(frac=1).to_parquet(
            tmp_path / "parquet" / f"{table.name}.parquet", index=False
        )
        csv_path = tmp_path / "csv" / f"{table.name}.csv"
        pdf.drop(columns="src_ord").rename(columns=headers).to_csv(
            csv_path, index=False
        )
    expected = collect_tuples(build_star_schema(spark, str(tmp_path / "parquet")))
    configure("spark.sql.files.maxPartitionBytes", "20k")
    assert_same_rows(
        collect_tuples(build_star_schema(spark, str(tmp_path / "csv"))), expected
    )


def test_tower_upsert_is_idempotent(spark, awkward_data, tmp_path):
    shutil.copytree(awkward_data, tmp_path, dirs_exist_ok=True)
    initial_rows = collect_tuples(upsert_towers(spark, awkward_data, str(tmp_path)))
    assert {row[-1] for row in initial_rows} == {"inserted", "updated", "unchanged"}
    rerun_df = upsert_towers(spark, str(tmp_path))
    assert_same_rows(
        collect_tuples(rerun_df), [(*row[:-1], "unchanged") for row in initial_rows]
    )


def test_stages_resume_after_failure_and_restart_when_inputs_change(spark, tmp_path):
    output, run_log = Output(spark, str(tmp_path)), []
    stages = {name: lambda name=name: run_log.append(name) for name in "abc"}
    with pytest.raises(ZeroDivisionError):
        refresh.run_stages(output, "old", {**stages, "b": lambda: 1 / 0})
    for input_fingerprint in ("old", "old", "new", "old"):
        run_log.append("|")
        refresh.run_stages(output, input_fingerprint, stages)
    assert "".join(run_log) == "a|bc||abc|abc"


def test_failed_refresh_resumes_and_writes_all_reports(
    spark, small_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "load_warehouse", None)
        refresh.refresh_raw_to_reports(spark, small_data, str(tmp_path))
    monkeypatch.setattr(refresh, "build_star_schema", None)
    result_df = refresh.refresh_raw_to_reports(spark, small_data, str(tmp_path))

    warehouse_dir = copy_star_schema_to_warehouse(
        tmp_path / "warehouse", tmp_path / "stored"
    )
    assert_matches_statement(result_df, "environment_quality", warehouse_dir)
    reports = list((tmp_path / "reports").iterdir())
    assert len(reports) == 7
    for report in reports:
        expected = (
            connect_duckdb(warehouse_dir).sql(load_statement(report.name)).fetchall()
        )
        assert_same_rows(collect_tuples(spark.read.parquet(str(report))), expected)
