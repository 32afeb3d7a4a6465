"""Tests that traced calls keep known values and append without changing existing warehouse rows."""

import math

import numpy as np
import pandas as pd
import pytest

from cellkpi.plans.star.traced import (
    TRACED_READINGS_TABLE,
    append_traced_calls,
    impute_traced_calls,
)
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import STAR_TABLES
from cellkpi.sources.tables import Source, read_table
from cellkpi.statements import load_statement
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

SAMPLED_COLUMN_NAMES = {
    "tower_id": "tower_drawn",
    "bandwidth": "bandwidth_drawn",
    "interference_type": "type_drawn",
}


def altered(source_dir: str, tmp_path, **predicates: str) -> Source:
    """Return a source with the given tables filtered by SQL predicates."""
    for name, predicate in predicates.items():
        filtered_rows = connect_duckdb(source_dir).sql(f"FROM {name} WHERE {predicate}")
        filtered_rows.write_parquet(f"{tmp_path}/{name}.parquet")
    return Source(source_dir, **dict.fromkeys(predicates, tmp_path))


def test_imputation_preserves_known_values_and_matches_donor_distributions(
    spark, medium_data, tmp_path
):
    source = altered(
        medium_data, tmp_path, wh_towers="tower_id < 100 OR tower_id % 7 = 0"
    )
    imputed = (
        impute_traced_calls(spark, source).toPandas().set_index("src_ord").sort_index()
    )
    calls = (
        pd.read_parquet(f"{medium_data}/traced_calls.parquet")
        .set_index("src_ord")
        .sort_index()
    )
    for column, flag in SAMPLED_COLUMN_NAMES.items():
        assert (imputed[flag] == calls[column].isna()).all() and imputed[
            column
        ].notna().all()
        assert (imputed[column][~imputed[flag]] == calls[column].dropna()).all()

    tower_ids = np.sort(pd.read_parquet(tmp_path / "wh_towers.parquet").tower_id)
    sampled_ids = np.sort(imputed.tower_id[imputed.tower_drawn])
    empirical_cdf = np.searchsorted(sampled_ids, tower_ids, "right") / len(sampled_ids)
    assert set(sampled_ids) <= set(tower_ids)
    uniform_cdf = np.arange(1, len(tower_ids) + 1) / len(tower_ids)
    assert np.abs(empirical_cdf - uniform_cdf).max() < 2.5 / math.sqrt(len(sampled_ids))
    sampled_types = imputed.interference_type[imputed.type_drawn]
    donor = pd.read_parquet(
        f"{medium_data}/rf_signals.parquet"
    ).interference_type.fillna("None")
    sampled_freq, donor_freq = (
        values.value_counts(normalize=True) for values in (sampled_types, donor)
    )
    errors = sampled_freq.sub(donor_freq, fill_value=0)
    assert errors.abs().max() < 2.5 / math.sqrt(len(sampled_types))
    assert imputed.bandwidth[imputed.bandwidth_drawn].between(50_000, 20_000_000).all()


def test_missing_values_remain_null_without_donors(spark, awkward_data, tmp_path):
    source = altered(awkward_data, tmp_path, wh_towers="false", rf_signals="false")
    imputed = impute_traced_calls(spark, source).toPandas()
    assert len(imputed) == 600
    assert all(
        (imputed[column].isna() == imputed[flag]).all()
        for column, flag in SAMPLED_COLUMN_NAMES.items()
    )


def test_append_extends_warehouse_with_sequential_keys(
    spark, awkward_data, tmp_path, as_if_large
):
    source = altered(awkward_data, tmp_path, wh_operators="operator_id IN (1, 3)")
    output = Output(spark, str(tmp_path / "target"))
    conn = connect_duckdb(awkward_data)
    appended_df = append_traced_calls(spark, source, output.folder)
    conn.register("added", appended_df.toArrow())
    conn.register("filled", impute_traced_calls(spark, source).toArrow())
    for table in STAR_TABLES:
        stored_df = read_table(spark, output.folder, table)
        assert set(collect_tuples(read_table(spark, source, table))) <= set(
            collect_tuples(stored_df)
        )
        conn.register(table.name, stored_df.toArrow())

    ts_expr = (
        f"if(ts_text = '1 Mar 2024', '2024-03-01', ({load_statement('time_of_text')}))"
    )
    conn.execute(
        f"""CREATE TABLE judged AS
            SELECT t.* EXCLUDE (tower_id, bandwidth, interference_type), f.* EXCLUDE src_ord,
                   CASE WHEN ts IS NULL THEN 'bad_time'
                        WHEN f.tower_id = 999 THEN 'unknown_tower' END AS reason
            FROM (SELECT *, {ts_expr} AS ts FROM traced_calls) t JOIN filled f USING (src_ord)"""
    )
    rejected = conn.sql(
        "SELECT src_ord, reason FROM judged WHERE reason IS NOT NULL"
    ).fetchall()
    assert_same_rows(
        collect_tuples(output.read("quarantine").select("src_ord", "reject_reason")),
        rejected,
    )
    columns = "ts, tower_id, operator_name, circle, environment_type, bandwidth, interference_type"
    actual_sql = f"""
        SELECT reading_id, full_date, {columns}, handover_rate, prb_utilization
        FROM added NATURAL JOIN dim_operator NATURAL JOIN dim_date NATURAL JOIN dim_environment"""
    expected_sql = f"""
        SELECT 2003 + row_number() OVER (ORDER BY src_ord), ts::DATE, {columns},
               if(user_id IS NULL, 0, avg(switched) OVER (PARTITION BY user_id)),
               if(load IS NULL OR isnan(load), NULL, least(greatest(load, 0), 100))
        FROM (SELECT *, 70 * call_duration / 900 + 30 * (1 - bandwidth / 9e7) AS load,
                     if(source_tower_id = lag(source_tower_id) OVER by_time, 0, 1) AS switched
              FROM judged JOIN wh_towers USING (tower_id) WHERE reason IS NULL
              WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, src_ord))"""
    assert_same_rows(conn.sql(actual_sql).fetchall(), conn.sql(expected_sql).fetchall())

    for key, max_id in {"operator_id": 3, "date_id": 9, "env_id": 7}.items():
        new_ids_sql = f"SELECT {key} FROM added WHERE {key} > {max_id} GROUP BY 1"
        new_ids = [
            row[0]
            for row in conn.sql(f"{new_ids_sql} ORDER BY min(src_ord)").fetchall()
        ]
        assert len(new_ids) > 1 and new_ids == list(
            range(max_id + 1, max_id + 1 + len(new_ids))
        )
    assert len(conn.sql("FROM fact_rf_readings")) == 603 + appended_df.count()
    conn.execute("CREATE OR REPLACE VIEW wh_readings AS FROM added")
    assert not any(
        row[-1]
        for row in conn.sql(load_statement("label_degradation_causes")).fetchall()
    )


def test_rerun_is_idempotent_and_keeps_ids_stable(
    spark, awkward_data, tmp_path, monkeypatch
):
    initial_source = altered(awkward_data, tmp_path, traced_calls="src_ord > 500")
    target = str(tmp_path / "target")
    original_write = Output.table

    def fail_before_last_write(self, name, df):
        if name.startswith(TRACED_READINGS_TABLE):
            raise RuntimeError("stopped")
        return original_write(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Output, "table", fail_before_last_write)
        append_traced_calls(spark, initial_source, target)
    initial_rows = sorted(
        collect_tuples(append_traced_calls(spark, initial_source, target))
    )
    assert (
        sorted(collect_tuples(append_traced_calls(spark, initial_source, target)))
        == initial_rows
    )
    all_rows = sorted(collect_tuples(append_traced_calls(spark, awkward_data, target)))
    assert all_rows[: len(initial_rows)] == initial_rows
    assert len({row[1] for row in all_rows}) == len(all_rows) > len(initial_rows)
    new_readings = (
        Output(spark, target)
        .read("fact_rf_readings")
        .where("reading_id > 2003")
        .toPandas()
    )
    assert sorted(new_readings.reading_id) == list(range(2004, 2004 + len(all_rows)))
