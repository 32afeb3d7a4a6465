"""Tests for stream failures, replays and late data. Final results are checked against SQL."""

from datetime import datetime, timedelta

import pytest

from cellkpi.jobs import all_jobs
from cellkpi.ml.trees import TreeEnsemble
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CALLS, CAUSE_MODEL, READINGS
from cellkpi.sources.tables import read_table
from cellkpi.streaming.daily_kpis import DailyTowerKpis, merge_daily_tower_kpis
from cellkpi.streaming.deliveries import CallIngestJob, CallFolderIngestJob
from cellkpi.streaming.handovers import HandoverRates
from cellkpi.streaming.readings import CircleCauses, HourlyKpis, SinrAlerts, TowerStatus
from tests.awkward import CALL_FILES
from tests.support import (
    assert_matches_statement,
    connect_duckdb,
    get_physical_plan,
    write_readings,
)

STREAMING_JOBS = {
    "merge_daily_tower_kpis": DailyTowerKpis,
    "stream_call_deliveries": CallIngestJob,
    "stream_circle_causes": CircleCauses,
    "stream_handover_rates": HandoverRates,
    "stream_hourly_kpis": HourlyKpis,
    "stream_sinr_alerts": SinrAlerts,
    "stream_tower_status": TowerStatus,
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_failure_after_batch_write_does_not_double_count(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    original_store = STREAMING_JOBS[name].store
    batch_ids = []

    def store_then_fail_once(self, batch_df, batch_id):
        original_store(self, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("stopped")

    monkeypatch.setattr(STREAMING_JOBS[name], "store", store_then_fail_once)
    with pytest.raises(Exception, match="stopped"):
        job(spark, awkward_data, str(tmp_path))
    assert_matches_statement(
        job(spark, awkward_data, str(tmp_path)), name, awkward_data
    )
    assert batch_ids.count(1) == 2


def test_batch_merge_is_idempotent(spark, awkward_data, tmp_path):
    job = DailyTowerKpis(Output(spark, str(tmp_path)))
    readings_df = read_table(spark, awkward_data, READINGS)
    batches = [
        readings_df.where("reading_id < 100"),
        readings_df.where("reading_id >= 100"),
    ]
    for index, batch_id in ((1, 0), (1, 0), (1, 1), (0, 0)):
        job.store(batches[index], batch_id)
    assert_matches_statement(job.result(), "merge_daily_tower_kpis", awkward_data)


def test_live_stream_resumes_from_backfill(spark, awkward_data, tmp_path):
    conn = connect_duckdb(awkward_data)
    target = str(tmp_path / "target")
    (tmp_path / "live").mkdir()
    for name, predicate in {
        "wh_readings": "reading_id > 400",
        "live/0": "reading_id < 600",
    }.items():
        conn.sql(f"FROM wh_readings WHERE {predicate}").write_parquet(
            f"{tmp_path}/{name}.parquet"
        )
    merge_daily_tower_kpis(spark, str(tmp_path), target)
    job = DailyTowerKpis(Output(spark, target))
    reader = spark.readStream.schema(READINGS.schema)
    job.start(reader.parquet(f"{tmp_path}/live"), availableNow=True).awaitTermination()
    assert_matches_statement(job.result(), "merge_daily_tower_kpis", awkward_data)


def test_failure_between_bitmap_update_and_merge_loses_no_data(
    spark, awkward_data, tmp_path
):
    job = DailyTowerKpis(Output(spark, str(tmp_path)))
    job.merged.upsert(0, spark.range(40).selectExpr("id AS word", "-1L AS bits"))
    job.store(read_table(spark, awkward_data, READINGS), 0)
    assert_matches_statement(job.result(), "merge_daily_tower_kpis", awkward_data)


def test_only_late_calls_trigger_reread_of_stored_calls(spark, tmp_path, monkeypatch):
    job = HandoverRates(Output(spark, str(tmp_path)))
    recorded_reads = []
    original_stored_calls = job.stored_calls

    def read_and_record(user_days, batch_id):
        calls_df = original_stored_calls(user_days, batch_id)
        recorded_reads.append(
            (batch_id, sorted(row.src_ord for row in calls_df.collect()))
        )
        return calls_df

    monkeypatch.setattr(job, "stored_calls", read_and_record)
    batches = [
        [(1, "2024-01-01 08:00", 7, 1), (2, "2024-01-01 09:00", 8, 1)],
        [(3, "2024-01-01 10:00", 7, 1), (4, "2024-01-02 10:00", 7, 1)],
        [(5, "2024-01-01 09:00", 7, 2), (6, "2024-01-01 09:00", 8, 1)],
    ]
    counts = []
    for batch_id, calls in enumerate(batches):
        batch_df = create_local_dataframe(spark, calls, CALLS.schema[:4])
        job.store(job.transform(batch_df), batch_id)
        counts.append({row.user_id: row[1:3] for row in job.result().collect()})
    assert counts == [
        {7: (1, 1), 8: (1, 1)},
        {7: (3, 1), 8: (1, 1)},
        {7: (4, 3), 8: (2, 1)},
    ]
    assert recorded_reads == [(2, [1, 3, 5])]


def test_readings_are_scored_before_aggregation_by_tower(spark, small_data, tmp_path):
    model = TreeEnsemble.load(read_table(spark, small_data, CAUSE_MODEL))
    job = TowerStatus(Output(spark, str(tmp_path)), model)
    plan = get_physical_plan(job.transform(read_table(spark, small_data, READINGS)))
    assert plan.rindex("Aggregate") < plan.index("ArrowEvalPython")


@pytest.mark.parametrize(
    ("name", "table", "earlier_rows"),
    [
        ("merge_daily_tower_kpis", "wh_readings", "reading_id BETWEEN 100 AND 500"),
        ("stream_hourly_kpis", "wh_readings", "reading_id BETWEEN 100 AND 500"),
        ("stream_call_deliveries", "call_file_lines", "file_name = 'quoted.csv'"),
    ],
)
def test_rerun_ingests_new_source_rows(
    spark, awkward_data, tmp_path, name, table, earlier_rows
):
    initial_snapshot = connect_duckdb(awkward_data).sql(
        f"FROM {table} WHERE {earlier_rows}"
    )
    initial_snapshot.write_parquet(str(tmp_path / f"{table}.parquet"))
    job = all_jobs()[name]
    target = str(tmp_path / "target")
    job(spark, str(tmp_path), target)
    assert_matches_statement(job(spark, awkward_data, target), name, awkward_data)


def test_late_readings_raise_and_retract_alerts(spark, tmp_path):
    schema = "operator_id long, lower_limit double, upper_limit double"
    limits_df = create_local_dataframe(spark, [(1, 10, 30)], schema)
    job = SinrAlerts(Output(spark, str(tmp_path / "alerts")), limits_df)
    old_ts = datetime(2024, 1, 1, 1)
    new_ts = datetime(2024, 1, 1, 2) + timedelta(days=90)
    batches = [
        [(old_ts, 20.0), (new_ts, 2.0)],
        [(old_ts, 60.0)],
        [(new_ts, 30.0), (old_ts, None)],
    ]
    alerts = []
    for batch_id, batch in enumerate(batches):
        records = [{"ts": ts, "sinr_proxy": sinr} for ts, sinr in batch]
        write_readings(tmp_path / "inbox" / str(batch_id), records)
        stream_df = spark.readStream.schema(READINGS.schema).parquet(
            f"{tmp_path}/inbox/*"
        )
        job.start(stream_df, availableNow=True).awaitTermination()
        alerts.append({row.hour_start: row.avg_sinr for row in job.result().collect()})
    assert alerts == [{new_ts: 2}, {old_ts: 40, new_ts: 2}, {old_ts: 40}]


def test_landing_files_are_ingested_exactly_once(spark, awkward_data, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CallFolderIngestJob(Output(spark, str(tmp_path / "target")), landing_dir)
    for file_names in (list(CALL_FILES)[:1], list(CALL_FILES)[1:], []):
        for name in file_names:
            (landing_dir / name).write_text("\n".join(CALL_FILES[name]))
        job.start(job.files(), availableNow=True).awaitTermination()
    assert_matches_statement(job.result(), "stream_call_deliveries", awkward_data)
    ingest_log = job.result().toPandas()
    calls = read_table(spark, job.output.folder, CALLS).toPandas()
    assert len(calls) == calls.src_ord.nunique() == ingest_log.loaded_rows.sum()
    assert (
        job.output.read("quarantine").count()
        == (ingest_log.rejected_rows + ingest_log.bad_time_rows).sum()
    )


def test_same_named_files_in_subdirectories_use_their_own_headers(spark, tmp_path):
    files = {
        "day=1/calls.csv": "Timestamp,User ID,Tower ID\n2024-01-01,1,100",
        "day 2+%/calls.csv": "Timestamp,Tower ID,User ID\n2024-01-02,200,2",
    }
    landing_dir = tmp_path / "our files" / "call_files"
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_text(text)
    records_df = all_jobs()["ingest_call_files"](spark, str(landing_dir.parent))
    job = CallFolderIngestJob(Output(spark, str(tmp_path / "target")), landing_dir)
    job.start(job.files(), availableNow=True).awaitTermination()
    for files_df, calls_df in (
        (records_df, records_df),
        (job.result(), job.output.read("calls")),
    ):
        assert {row.file_name for row in files_df.collect()} == set(files)
        assert sorted(calls_df.select("user_id", "source_tower_id").collect()) == [
            (1, 100),
            (2, 200),
        ]
