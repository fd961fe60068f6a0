"""Publishing: reruns leave one copy, empty tables keep a header, stopped runs
resume, backfills touch only their range, and CSV round-trips awkward text."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import jobs
from starforge.plans.etl import (
    backfill_snapshots,
    export_airports_csv,
    publish_labels,
    republish_lookup_changes,
    snapshot_etl,
)
from starforge.schemas import PUBLISH_ORDER, REPORT_SCHEMA
from starforge.sources import tables
from starforge.sources.publish import SnapshotPublisher, by_snapshot
from starforge.sources.tables import TABLE_NAMES, Inputs, only_snapshots, table_path


def _files(root: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/snapshot_id=*/part-*")}


def test_rerun_is_idempotent_and_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-pub-")
    inputs = Inputs.load(spark, small_dir)
    labels = sorted(r[0] for r in inputs.reports.select("snapshot_id").distinct().collect())
    # A stopped run: only the first two snapshots got published.
    publish_labels(spark, inputs, spark.createDataFrame([(x,) for x in labels[:2]], "snapshot_id string"), out)
    early = {p: t for p, t in _files(out).items() if labels[0] in p or labels[1] in p}
    first = sorted(map(tuple, snapshot_etl(spark, inputs, out).collect()))
    assert {p: t for p, t in _files(out).items() if p in early} == early
    assert len(first) == 5 * len(labels)
    files = _files(out)
    second = sorted(map(tuple, snapshot_etl(spark, inputs, out).collect()))
    assert second == first
    assert _files(out) == files
    for name in PUBLISH_ORDER:
        for label in labels:
            parts = glob.glob(f"{out}/{name}/snapshot_id={label}/part-*.csv")
            assert len(parts) >= 1
            with open(parts[0], encoding="utf-8") as fh:
                assert fh.readline().strip(), "every file starts with its header"
    fact = SnapshotPublisher(spark, out).read_table("flights_fact")
    counts = {(snapshot, table): n for snapshot, table, n in first}
    assert fact.count() == sum(v for (s, t), v in counts.items() if t == "flights_fact")


def test_changed_snapshots_are_published_again(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-pub-")
    whole = Inputs.load(spark, small_dir)
    labels = sorted(r[0] for r in whole.reports.select("snapshot_id").distinct().collect())[:3]
    some = Inputs(whole.reports.where(F.col("snapshot_id").isin(labels)),
                  whole.details.where(F.col("snapshot_id").isin(labels)),
                  whole.airlines, whole.airports)
    # At first, half of one snapshot's reports and none of another's details have landed.
    early = Inputs(some.reports.where((F.col("snapshot_id") != labels[0])
                                      | (F.col("ingest_seq") % 2 == 0)),
                   some.details.where(F.col("snapshot_id") != labels[1]), some.airlines, some.airports)
    snapshot_etl(spark, early, out)
    unchanged = {p: t for p, t in _files(out).items() if labels[2] in p}
    again = sorted(map(tuple, snapshot_etl(spark, some, out).collect()))
    fresh = tempfile.mkdtemp(prefix="run-pub-")
    assert again == sorted(map(tuple, snapshot_etl(spark, some, fresh).collect()))
    tables = [SnapshotPublisher(spark, root).read_table("aircrafts_dim") for root in (out, fresh)]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty()
    assert {p: t for p, t in _files(out).items() if labels[2] in p} == unchanged


def test_lookup_changes_republish_what_they_alter(spark, small_dir):
    out, fresh = (tempfile.mkdtemp(prefix="run-pub-") for _ in range(2))
    old = Inputs.load(spark, small_dir)
    # At first the lookup lacks an airport that few snapshots use; later it comes back, one
    # airline is renamed and another airport goes. One more airline that nobody flies changes.
    publisher = SnapshotPublisher(spark, out)
    snapshot_etl(spark, old, fresh)
    whole = SnapshotPublisher(spark, fresh)
    usage = sorted(whole.read_table("airports_dim").groupBy("airport_iata").count().collect(), key=lambda r: r[::-1])
    back, gone = usage[0][0], usage[1][0]
    airline = min(whole.read_table("airlines_dim").where("airline_name is not null")
                  .groupBy("airline_iata").count().collect(), key=lambda r: r[::-1])[0]
    flown = [r[0] for r in whole.read_table("airlines_dim").select("airline_iata").distinct().collect()]
    idle = old.airlines.where(~F.col("iata_code").isin(flown)).first()["iata_code"]
    snapshot_etl(spark, Inputs(old.reports, old.details, old.airlines, old.airports.where(F.col("iata") != back)), out)

    def rename(codes):
        return old.airlines.withColumn("name", F.when(F.col("iata_code").isin(codes), "Renamed").otherwise(F.col("name")))

    new = Inputs(old.reports, old.details, rename([airline]), old.airports.where(F.col("iata") != gone))
    snapshot_etl(spark, new, fresh := tempfile.mkdtemp(prefix="run-pub-"))
    whole = SnapshotPublisher(spark, fresh)
    want = {(r.snapshot_id, name) for name in PUBLISH_ORDER for one, other in ((whole, publisher), (publisher, whole))
            for r in one.read_table(name).exceptAll(other.read_table(name)).select("snapshot_id").distinct().collect()}
    touched = {s for s, _ in want}
    before = _files(out)
    rows = republish_lookup_changes(spark, new, out).collect()
    assert {r[:2] for r in rows} == want and len(rows) == len(want) > 0
    after = _files(out)
    assert {p for p in before if p not in after or after[p] != before[p]} == {
        p for p in before if any(s in p for s in touched)}
    for name in PUBLISH_ORDER:
        a, b = publisher.read_table(name), whole.read_table(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert republish_lookup_changes(spark, new, out).isEmpty()
    shown = _files(out)
    unseen = Inputs(new.reports, new.details, rename([airline, idle]), new.airports)
    assert republish_lookup_changes(spark, unseen, out).isEmpty() and _files(out) == shown
    # The whole job publishes lookup changes too.
    snapshot_etl(spark, old, out)
    assert publisher.read_table("airlines_dim").where("airline_name = 'Renamed'").isEmpty()


def test_export_returns_only_the_snapshots_it_wrote(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-csv-") + "/airports"
    whole = Inputs.load(spark, small_dir)
    labels = sorted(r[0] for r in whole.reports.select("snapshot_id").distinct().collect())
    for some in (labels[:2], labels[1:2]):
        rows = export_airports_csv(spark, Inputs(
            whole.reports.where(F.col("snapshot_id").isin(some)), whole.details,
            whole.airlines, whole.airports), out)
        assert sorted(r[0] for r in rows.select("snapshot_id").distinct().collect()) == some


def test_backfill_replaces_only_its_range(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-pub-")
    inputs = Inputs.load(spark, small_dir)
    snapshot_etl(spark, inputs, out)
    labels = sorted(r[0] for r in inputs.reports.select("snapshot_id").distinct().collect())
    before = _files(out)
    rows = backfill_snapshots(spark, inputs, out, labels[1], labels[2])
    assert sorted({r.snapshot_id for r in rows.collect()}) == labels[1:3]
    after = _files(out)
    untouched = [p for p in before if labels[1] not in p and labels[2] not in p]
    assert all(after.get(p) == before[p] for p in untouched)
    assert all(p not in after for p in before if labels[1] in p)


def test_backfill_covers_every_day_by_default(spark, small_dir, tmp_path):
    for name in TABLE_NAMES:
        table = spark.read.parquet(table_path(small_dir, name))
        if name == "position_reports":
            # The last snapshots move to the next day.
            table = table.withColumn("snapshot_id", F.expr(
                "if(snapshot_id > '20240304T0500', replace(snapshot_id, '0304T', '0305T'), snapshot_id)"))
        table.write.parquet(table_path(str(tmp_path), name))
    landed = {r[0] for r in spark.read.parquet(table_path(str(tmp_path), "position_reports"))
              .select("snapshot_id").distinct().collect()}
    rows = jobs.backfill_snapshots(spark, str(tmp_path), out=f"{tmp_path}/out").collect()
    assert len({x[:8] for x in landed}) == 2 and {r.snapshot_id for r in rows} == landed


def test_snapshot_without_fleet_reports_publishes_headers(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-pub-")
    base = Inputs.load(spark, small_dir)
    # One made-up snapshot whose only report is outside the fleet.
    odd = spark.createDataFrame([(1, "20240101T0000", "abc", 0, 0, 0, "AAA", "BBB", "XA", 0, 1.0,
                                  1.0, "R1", "B738", 1704067200, None)], REPORT_SCHEMA)
    inputs = Inputs(odd, base.details, base.airlines, base.airports)
    rows = snapshot_etl(spark, inputs, out).collect()
    assert sorted((r.table_name, r.row_count) for r in rows) == sorted((t, 0) for t in PUBLISH_ORDER)
    for name in PUBLISH_ORDER:
        (part,) = glob.glob(f"{out}/{name}/snapshot_id=20240101T0000/part-*.csv")
        with open(part, encoding="utf-8") as fh:
            assert fh.read().count("\n") == 1


def test_folders_of_a_small_table_are_written_by_several_tasks(spark):
    rows = spark.range(40).select(F.col("id").cast("string").alias("snapshot_id"))
    assert by_snapshot(rows, None).select(F.spark_partition_id()).distinct().count() > 1


def test_few_and_many_snapshots_are_chosen_alike(spark, monkeypatch):
    rows = spark.range(40).select((F.col("id") % 10).cast("string").alias("snapshot_id"), "id")
    labels = rows.where("snapshot_id IN ('2', '7')").select("snapshot_id")
    few = only_snapshots(rows, labels)
    monkeypatch.setattr(tables, "NAMED_SNAPSHOTS", 1)
    many = only_snapshots(rows, labels)
    assert sorted(r.id for r in few.collect()) == sorted(r.id for r in many.collect()) == [2, 7, 12, 17, 22, 27, 32, 37]
    assert only_snapshots(rows, labels.limit(0)).isEmpty()


def test_lookup_csv_binds_by_header_and_keeps_order(spark):
    from starforge.sources.tables import scan_airline_lookup_csv
    path = tempfile.mkdtemp(prefix="run-csv-") + "/airlines.csv"
    # Made-up lookup rows: columns out of order, the code NA, an empty name,
    # a padded name and a quoted comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,iata_code,alias,icao_code\n'
                 'Alpha Air,XA,,AAA\n'
                 ',NA,,NNN\n'
                 '"  Padded, Inc.  ",XB,Pad,BBB\n')
    rows = scan_airline_lookup_csv(spark, path).orderBy("lookup_seq").collect()
    assert [(r.iata_code, r.name, r.alias, r.icao_code) for r in rows] == [
        ("XA", "Alpha Air", None, "AAA"), ("NA", None, None, "NNN"),
        ("XB", "  Padded, Inc.  ", "Pad", "BBB")]
