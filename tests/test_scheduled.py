"""The half-hourly job: its log equals a plain reading of what had landed by each run, its
tables end as those of a whole build, and stops neither lose nor repeat a run."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.etl import snapshot_etl
from starforge.plans.sql import load_sql
from starforge.schemas import PUBLISH_ORDER
from starforge.sources.publish import SnapshotPublisher
from starforge.sources.tables import Inputs
from starforge.streaming.scheduled import ScheduledRuns, due_after, scheduled_runs


def assert_published_alike(spark, one, other):
    for name in PUBLISH_ORDER:
        a, b = (SnapshotPublisher(spark, root).read_table(name) for root in (one, other))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_runs_are_due_at_half_hours(spark):
    times = ["2024-03-04 00:00:00", "2024-03-04 00:00:00.000001", "2024-03-04 00:30:00", "2024-03-04 23:59:59"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        due_after(F.to_timestamp("t")).cast("string")).collect()
    assert [r[0][5:16] for r in rows] == ["03-04 00:00", "03-04 00:30", "03-04 00:30", "03-05 00:00"]


def test_files_in_any_batches_give_the_same_runs(spark, small_dir, tmp_path):
    inputs = Inputs.load(spark, small_dir)
    reports, details = f"{tmp_path}/reports", f"{tmp_path}/details"
    cut = inputs.reports.selectExpr("percentile(unix_micros(received_at), 0.5)").first()[0]

    def land(early: bool) -> None:
        for rows, at, path in ((inputs.reports, "received_at", reports), (inputs.details, "fetched_at", details)):
            side = F.unix_micros(at) <= cut
            rows.where(side if early else ~side).repartition(3, at).write.mode("append").parquet(path)

    def load() -> Inputs:
        return Inputs(spark.read.schema(inputs.reports.schema).parquet(reports),
                      spark.read.schema(inputs.details.schema).parquet(details),
                      inputs.airlines, inputs.airports)

    args = (spark, reports, details, load, f"{tmp_path}/state", f"{tmp_path}/published")
    land(early=True)
    first = scheduled_runs(*args)
    made = first.count()
    land(early=False)
    # The job stops in the middle of a batch, after its notes are written, and starts again.
    job = ScheduledRuns(spark, lambda: (_ for _ in ()).throw(OSError("stopped for the test")),
                        f"{tmp_path}/state", f"{tmp_path}/published")
    with pytest.raises(Exception, match="stopped for the test"):
        job.start(reports, details, available_now=True).awaitTermination()
    assert job.log().count() == made
    columns, log = spark_rows(scheduled_runs(*args))
    assert len(log) > made > 0
    # The run in progress at the cut was made twice, and its second figures count.
    assert_same_rows(log, duck_rows(duck_for(small_dir), load_sql("scheduled_runs"), columns))


def test_tables_end_as_those_of_a_whole_build(spark, small_dir, tmp_path):
    before = jobs.scheduled_runs(spark, small_dir, root=f"{tmp_path}/runs").count()
    assert jobs.scheduled_runs(spark, small_dir, root=f"{tmp_path}/runs").count() == before
    snapshot_etl(spark, Inputs.load(spark, small_dir), f"{tmp_path}/whole")
    assert_published_alike(spark, f"{tmp_path}/runs/published", f"{tmp_path}/whole")


def test_runs_that_are_not_due_wait(spark, small_dir, tmp_path):
    inputs = Inputs.load(spark, small_dir)
    job = ScheduledRuns(spark, lambda: inputs, f"{tmp_path}/state", f"{tmp_path}/published")
    job.note(inputs.reports.select(F.col("received_at").alias("landed_at"), "snapshot_id"), 0)
    now = dt.datetime(2024, 3, 4, 3, 10, tzinfo=dt.UTC)
    job.make_due(now)
    assert 0 < job.log().count() == job.log().where("run_at <= '2024-03-04T03:00:00Z'").count()
    made = job.log().count()
    job.make_due(now)
    assert job.log().count() == made
