"""Tests for I/O: CSV files, the checkpoint directory, warehouses and the upsert table."""

import csv
import tempfile
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellkpi.__main__ import main
from cellkpi.plans.ingest.deliveries import ingest_call_files
from cellkpi.plans.ingest.profiles import preview_raw_sources
from cellkpi.plans.reports.dashboard import export_dashboard_extract
from cellkpi.plans.star.warehouse import load_warehouse, readings_csv_round_trip
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output, get_checkpoint_dir
from cellkpi.schemas import CALLS, OPERATOR_CODES, READINGS, TOWERS_404
from cellkpi.sources.csv_files import read_csv
from cellkpi.sources.tables import read_as_stored, read_table
from cellkpi.sources.upserts import UpsertTable
from cellkpi.sources.warehouse import (
    DatabaseWarehouse,
    FolderWarehouse,
    get_configured_warehouse,
)
from tests.awkward import CALL_FILES
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    collect_tuples,
    write_readings,
)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    strings = [
        None,
        "",
        "None",
        " a ",
        "a\r\nb",
        "\r",
        '"',
        '\\",',
        "#x",
        "\ufeffé",
        "\x00",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    records = [
        {"call_type": s, "rsrp_proxy": x, "ts": ts} for s in strings for x in numbers
    ]
    source = write_readings(tmp_path / "source", records)
    target = str(tmp_path / "target")
    expected = sorted(collect_tuples(read_table(spark, source, READINGS)))
    readings_csv_round_trip(spark, source, target)
    assert (
        sorted(collect_tuples(readings_csv_round_trip(spark, source, target)))
        == expected
    )
    assert sorted(collect_tuples(read_table(spark, target, READINGS))) == expected


def test_exported_extract_matches_returned_dataframe(spark, awkward_data, tmp_path):
    extract_df = export_dashboard_extract(spark, awkward_data, str(tmp_path))
    written_df = read_csv(
        spark, str(tmp_path / "dashboard_extract.csv"), extract_df.schema
    )
    assert_matches_statement(written_df, "export_dashboard_extract", awkward_data)
    assert sorted(extract_df.inputFiles()) == sorted(written_df.inputFiles())


def test_raw_csv_preserves_row_order_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "1")
    (tmp_path / "towers_404.csv").mkdir()
    for name, cell_ids in {
        "a": range(1, 21),
        "b": range(21, 400),
        "c": range(400, 431),
    }.items():
        with open(tmp_path / "towers_404.csv" / f"{name}.csv", "w", newline="") as file:
            header = [
                "cid",
                "note.1",
                "radio",
                "mcc",
                "mnc",
                "lac",
                "long",
                "lat",
                "range",
            ]
            rows = [
                [cid, "a, b", "NA", "404.0", "", 1, 77.5, "nan", 900]
                for cid in cell_ids
            ]
            csv.writer(file).writerows([header, *rows])
    expected = [
        (n, None, 404, None, 1, n, 77.5, None, 900, None, None) for n in range(1, 431)
    ]
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), TOWERS_404)), expected
    )


def test_infers_narrowest_type_for_undeclared_csv_columns(spark, tmp_path):
    lines = [",mcc,share,note,spare", "0,404,1,7,", "1,405,.5,x,NA"]
    (tmp_path / "operator_codes.csv").write_text("\n".join(lines))
    dtypes = dict(
        read_as_stored(spark, str(tmp_path), OPERATOR_CODES).drop("src_ord").dtypes
    )
    assert list(dtypes.values()) == ["bigint", "bigint", "double", "string", "string"]


def test_job_refuses_to_overwrite_its_source(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the source"):
        load_warehouse(spark, str(tmp_path), f"file:{tmp_path}/")


def test_errors_list_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="calls.parquet, calls, calls.csv"):
        read_table(spark, str(tmp_path), CALLS)
    (tmp_path / "operator_codes.csv").write_text("mcc,operator\n404,Zed\n")
    with pytest.raises(ValueError, match="lacks the columns mnc, circle"):
        read_table(spark, str(tmp_path), OPERATOR_CODES)


def test_ingesting_call_files_matches_ingesting_lines_table(
    spark, awkward_data, tmp_path
):
    (tmp_path / "call_files").mkdir()
    for name, lines in CALL_FILES.items():
        (tmp_path / "call_files" / name).write_text("\r\n".join(lines), newline="")
    target = str(tmp_path / "target")
    actual = ingest_call_files(spark, str(tmp_path), target)
    expected = ingest_call_files(spark, awkward_data)
    assert_same_rows(
        collect_tuples(actual.drop("line_id")), collect_tuples(expected.drop("line_id"))
    )
    quarantine_df = Output(spark, target).read("quarantine")
    assert ("2024-03-11,3,4,open,extra", "too_many_fields") in [
        r[2:] for r in collect_tuples(quarantine_df)
    ]
    assert (
        read_table(spark, target, CALLS).count() + quarantine_df.count()
        == actual.count()
    )


def test_preview_shows_first_rows_of_each_source(spark, awkward_data):
    preview = {
        row[:2]: row[2]
        for row in collect_tuples(preview_raw_sources(spark, awkward_data))
    }
    assert len(preview) == 4 * 3 + 5
    assert (
        preview["operator_codes", 3]
        == '{"mcc":404,"mnc":2,"operator_name":null,"circle":"South"}'
    )


def test_checkpoint_dir_is_required_except_in_local_mode(tmp_path, monkeypatch):
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/a"})
        )
        == "hdfs:/a"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    assert (
        get_checkpoint_dir(local_session)
        == get_checkpoint_dir(local_session)
        == str(next(tmp_path.iterdir()))
    )


def test_load_overwrites_warehouse_and_exposes_it_to_sql(
    spark, small_data, awkward_data, tmp_path
):
    load_warehouse(spark, small_data, str(tmp_path))
    summary_df = load_warehouse(spark, awkward_data, str(tmp_path))
    assert_matches_statement(summary_df, "load_warehouse", awkward_data)
    assert spark.sql("SELECT count(*) FROM dim_operator").first()[0] == 4


def test_warehouse_is_configured_from_database_settings(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert isinstance(get_configured_warehouse(output, {}), FolderWarehouse)
    with pytest.raises(ValueError, match="DB_PASSWORD"):
        get_configured_warehouse(output, {"DB_HOST": "db.example"})
    # The host and password are dummy test values.
    warehouse = get_configured_warehouse(
        output, {"DB_HOST": "db.example", "DB_PASSWORD": "made-up"}
    )
    assert warehouse.location == "jdbc:postgresql://db.example:5432/cellkpi"
    assert "made-up" not in repr(warehouse)


def test_jdbc_load_is_idempotent(spark, small_data, tmp_path):
    # Spark's bundled Derby database runs in-process. The credentials are dummy test values.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    warehouse = DatabaseWarehouse(
        spark, "jdbc:derby:memory:star;create=true", "app", "made-up"
    )
    load_warehouse(spark, small_data, warehouse=warehouse)
    summary_df = load_warehouse(spark, small_data, warehouse=warehouse)
    assert_matches_statement(summary_df, "load_warehouse", small_data)
    source_df = read_table(spark, small_data, READINGS)
    assert_same_rows(
        collect_tuples(warehouse.read(READINGS)), collect_tuples(source_df)
    )


def test_upsert_table_matches_dict_semantics(spark, tmp_path):
    table = UpsertTable(
        Output(spark, str(tmp_path)), "k long, v long", ("k",), merge_every=2
    )
    assert (collect_tuples(table.read()), table.next_batch()) == ([], 0)
    expected = {}
    batches = [
        {1: 1, 2: 1, None: 1},
        {2: None, 3: 2},
        {1: 3},
        {2: 4, None: None},
        {},
        {1: None},
    ]
    for batch_id, changes in enumerate(batches):
        batch_df = create_local_dataframe(spark, changes.items(), "k long, v long")
        for _ in range(2):
            table.upsert(batch_id, batch_df, remove=F.isnull("v"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(collect_tuples(table.read()), expected.items())
    assert_same_rows(collect_tuples(table.read(before=2)), [(1, 1), (None, 1), (3, 2)])
    assert collect_tuples(table.read_for(spark.range(3, 9).toDF("k"))) == [(3, 2)]
    latest_compacted_dir = max(tmp_path.iterdir())
    assert latest_compacted_dir.name.endswith("5.from.4")
    assert spark.read.parquet(str(latest_compacted_dir)).count() == 1


def test_upsert_table_ignores_uncommitted_batch(spark, tmp_path):
    table = UpsertTable(Output(spark, str(tmp_path)), "id long, v long", ("id",))
    table.upsert(0, spark.range(2).withColumn("v", F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            1, spark.range(2).withColumn("v", F.raise_error("stopped").cast("long"))
        )
    assert (sorted(collect_tuples(table.read())), table.next_batch()) == (
        [(0, 0), (1, 1)],
        1,
    )


def test_cli_runs_job_and_writes_result(spark, small_data, tmp_path, capsys, caplog):
    caplog.set_level("INFO", "cellkpi")
    main(["worst_towers", small_data, str(tmp_path), "--rows", "2"])
    assert "worst_signal_rank" in capsys.readouterr().out
    assert Output(spark, str(tmp_path)).read("worst_towers").count() == 20
    main(["build_dim_tower", small_data, str(tmp_path)])
    assert "repeated_codes" in caplog.text
