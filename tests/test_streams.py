"""Stream jobs over report files landing in received_at order, with a restart
half way and repeated rows in a later file: after all input the outputs equal
the batch jobs over the same reports."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starforge.operators.versions import VersionedTable
from starforge.plans.etl import snapshot_etl
from starforge.plans.reports import count_flights, latest_position_per_aircraft
from starforge.plans.star import clean_flights
from starforge.sources.tables import Inputs, table_path
from starforge.streaming import reports as streams
from starforge.streaming.landing import one_file_pattern
from starforge.streaming.snapshots import stream_snapshots

FILES = 6


@pytest.fixture(scope="module")
def landing(small_dir):
    """Report files in received_at order; the last one repeats rows of the first."""
    table = pq.read_table(table_path(small_dir, "position_reports"))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending"),
                                               ("ingest_seq", "ascending")]))
    folder = tempfile.mkdtemp(prefix="run-land-")
    step = -(-table.num_rows // FILES)
    paths = []
    for i in range(FILES):
        paths.append(table.slice(i * step, step))
    paths.append(table.slice(0, 50))
    written = []
    for i, part in enumerate(paths):
        path = os.path.join(folder, f"reports-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        written.append(path)
    return folder, written


def _stage(landing, upto):
    folder, written = landing
    staged = tempfile.mkdtemp(prefix="run-stage-")
    return staged, [(p, os.path.join(staged, os.path.basename(p))) for p in written[:upto]]


def _link(pairs):
    for src, dst in pairs:
        if not os.path.exists(dst):
            os.symlink(src, dst)


def _run_twice(landing, run):
    """Run over the first half of the files, then restart over all of them."""
    staged, first = _stage(landing, FILES // 2)
    _link(first)
    run(staged)
    _, everything = _stage(landing, FILES + 1)
    _link([(src, os.path.join(staged, os.path.basename(src))) for src, _ in everything])
    return run(staged)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_flight_counts_survive_restart(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="run-stream-")
    out = _run_twice(landing, lambda src: streams.stream_flight_counts(
        spark, src, root, max_files_per_trigger=1))
    reports = Inputs.load(spark, small_dir).reports
    from pyspark.sql import functions as F
    want = (reports.where(F.col("aircraft_code").isin(list(streams.FLEET_TYPES)))
            .groupBy("snapshot_id", "aircraft_code")
            .agg(F.count_distinct("flight_id").alias("flights")))
    cols = ["snapshot_id", "aircraft_code", "flights"]
    assert _rows(out, cols) == _rows(want, cols)
    assert count_flights(reports).count() == out.count()


def test_dedup_and_hourly_counts(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="run-stream-")
    landed = _run_twice(landing, lambda src: streams.stream_dedup_reports(
        spark, src, root, max_files_per_trigger=2))
    reports = Inputs.load(spark, small_dir).reports
    assert landed.count() == reports.select("ingest_seq").distinct().count()
    root2 = tempfile.mkdtemp(prefix="run-stream-")
    hourly = _run_twice(landing, lambda src: streams.stream_hourly_airline_reports(
        spark, src, root2, max_files_per_trigger=1))
    from pyspark.sql import functions as F
    want = (reports.dropDuplicates(["ingest_seq"])
            .where(F.col("aircraft_code").isin(list(streams.FLEET_TYPES))
                   & F.col("time").isNotNull() & F.col("airline_iata").isNotNull()
                   & (F.col("airline_iata") != "N/A"))
            .groupBy(F.timestamp_seconds(F.col("time") - F.col("time") % 3600)
                     .alias("window_start"), "airline_iata")
            .agg(F.count(F.lit(1)).alias("reports")))
    cols = ["window_start", "airline_iata", "reports"]
    assert _rows(hourly, cols) == _rows(want, cols)


def test_a_batch_lands_in_few_files_whatever_its_snapshots(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-stream-")
    source = one_file_pattern(table_path(small_dir, "position_reports"))
    counts = streams.stream_flight_counts(spark, source, root)
    snapshots = counts.select("snapshot_id").distinct().count()
    for table in ("reports", "flight_counts"):
        files = [f for _, _, names in os.walk(f"{root}/{table}") for f in names if f.endswith(".parquet")]
        assert 0 < len(files) < snapshots


def test_latest_positions_equal_batch(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="run-stream-")
    live = _run_twice(landing, lambda src: streams.stream_latest_positions(
        spark, src, root, max_files_per_trigger=1))
    i = Inputs.load(spark, small_dir)
    want = latest_position_per_aircraft(clean_flights(i.reports, i.details))
    cols = ["aircraft_registration", "snapshot_id", "flight_id", "time"]
    assert _rows(live, cols) == _rows(want, cols)


def test_stream_snapshots_publish_what_the_batch_run_publishes(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="run-stream-")
    inputs = Inputs.load(spark, small_dir)
    published = _run_twice(landing, lambda src: stream_snapshots(
        spark, src, inputs, f"{root}/state", f"{root}/published", max_files_per_trigger=2))
    batch = snapshot_etl(spark, inputs, tempfile.mkdtemp(prefix="run-batch-"))
    cols = ["snapshot_id", "table_name", "row_count"]
    assert _rows(published, cols) == _rows(batch, cols)


def test_latest_positions_handle_a_displaced_first_report(spark):
    from starforge.schemas import REPORT_SCHEMA
    folder = tempfile.mkdtemp(prefix="run-land-")
    # Made-up reports: flight f1's first report lands after a later one.
    later = [(10, "20240101T0000", "f1", 0, 1000, 100, "AAA", "BBB", "XA", 0, 1.0, 1.0, "R1",
              "E190", 1704067500, None)]
    earlier = [(5, "20240101T0000", "f1", 0, 900, 100, "AAA", "BBB", "XA", 0, 2.0, 2.0, "R1",
                "E190", 1704067000, None)]
    root = tempfile.mkdtemp(prefix="run-stream-")
    for i, rows in enumerate((later, earlier)):
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.parquet(path)
        out = streams.stream_latest_positions(spark, f"{folder}/part-*", root)
    (row,) = out.collect()
    assert (row.latitude, row.time) == (2.0, 1704067000)


def test_latest_positions_survive_a_stop_before_the_commit(spark, small_dir, landing, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-stream-")
    staged, files = _stage(landing, FILES + 1)
    _link(files[:2])
    streams.stream_latest_positions(spark, staged, root)
    _link(files)
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", lambda *a: 1 / 0)
        with pytest.raises(StreamingQueryException):
            streams.stream_latest_positions(spark, staged, root)
    live = streams.stream_latest_positions(spark, staged, root)
    i = Inputs.load(spark, small_dir)
    want = latest_position_per_aircraft(clean_flights(i.reports, i.details))
    cols = ["aircraft_registration", "snapshot_id", "flight_id", "time"]
    assert _rows(live, cols) == _rows(want, cols)
