"""Checks, caps and scans on made-up rows that break the rules they look for."""

from __future__ import annotations

from collections import Counter

from starforge import jobs
from starforge.plans import intake
from starforge.plans.reports import missing_snapshots
from starforge.plans.star import build_star
from starforge.schemas import REPORT_SCHEMA
from starforge.sources.tables import Inputs, conform


def _violations(df):
    return {(r.table_name, r.column_name): r.violations for r in df.collect()}


def test_deletes_of_chosen_codes(spark, small_dir, tmp_path):
    flights = jobs.star_schema(spark, small_dir).collect()
    airport = Counter(r.origin_iata for r in flights if r.origin_iata).most_common(1)[0][0]
    left = jobs.cascade_delete_airports(spark, small_dir, [airport], str(tmp_path / "left")).collect()
    kept = {(r.snapshot_id, r.aircraft_id) for r in flights if airport not in (r.origin_iata, r.destination_iata)}
    assert {(r.snapshot_id, r.aircraft_id) for r in left} == kept and 0 < len(left) == len(kept) < len(flights)
    aircraft = spark.read.parquet(str(tmp_path / "left" / "aircrafts_dim")).collect()
    assert {(r.snapshot_id, r.id) for r in aircraft} == kept

    airline = Counter(r.airline_iata for r in flights if r.airline_iata).most_common(1)[0][0]
    blocked = jobs.restrict_delete_airlines(spark, small_dir, [airline, "no such code"]).collect()
    assert {(r.snapshot_id, r.airline_iata): r.references for r in blocked} == Counter(
        (r.snapshot_id, r.airline_iata) for r in flights if r.airline_iata == airline)


def test_values_that_do_not_fit_are_set_aside_as_they_came(spark):
    good = {"ingest_seq": "1", "heading": "12", "altitude": "9", "snapshot_id": "s"}
    texts = spark.createDataFrame([good, good | {"altitude": "9x"}])
    found = conform(texts, REPORT_SCHEMA)
    assert [r.altitude for r in found.rows.collect()] == [9]
    assert [(r.altitude, r.reason) for r in found.quarantine.collect()] == [
        ("9x", "type_mismatch:altitude")]
    numbers = spark.createDataFrame([(1, 12.0), (2, 12.7), (3, None)],
                                    "ingest_seq long, heading double")
    found = conform(numbers, REPORT_SCHEMA)
    assert sorted((r.ingest_seq, r.heading) for r in found.rows.collect()) == [(1, 12), (3, None)]
    assert [r.heading for r in found.quarantine.collect()] == ["12.7"]


def test_cap_keeps_the_first_arrivals_of_each_type(spark, small_dir):
    reports = Inputs.load(spark, small_dir).reports
    capped = intake.cap_per_type(reports, n=2).collect()
    first: dict = {}
    for r in reports.distinct().orderBy("ingest_seq").collect():
        if r.aircraft_code in intake.FLEET_TYPES:
            first.setdefault((r.snapshot_id, r.aircraft_code), []).append(r.ingest_seq)
    assert sorted(r.ingest_seq for r in capped) == sorted(q for v in first.values() for q in v[:2])


def test_a_gap_in_the_schedule_is_reported(spark):
    seen = spark.createDataFrame([("20240101T0000",), ("20240101T0130",)], "snapshot_id string")
    assert sorted(r.snapshot_id for r in missing_snapshots(seen).collect()) == [
        "20240101T0030", "20240101T0100"]


def test_reports_without_ids_scan_the_reports_once(spark, small_dir):
    for job in (jobs.route_counts_daily, jobs.airline_daily_rollup, jobs.flight_tracks,
                jobs.latest_position_per_aircraft, jobs.zone_traffic):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        full = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert full.count("position_reports") == 1, job.__name__
        assert "fetched_at" not in plan and "flight_details" not in full
