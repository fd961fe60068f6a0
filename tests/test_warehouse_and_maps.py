"""Lasting keys, late reports in the cumulative tables, nearest airports and stored sketches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.nearest import nearest_place
from starforge.plans import history, sketches
from starforge.plans.star import airline_names, clean_flights, clean_rows, complete_airports
from starforge.plans.warehouse import KEYS, Warehouse
from starforge.sources.tables import Inputs


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs.load(spark, small_dir)


def with_reports(inputs, reports):
    return Inputs(reports, inputs.details, inputs.airlines, inputs.airports)


def key_map(rows):
    """{(dimension, code): key}, each code with one key and each key with one code."""
    found = {}
    for r in rows:
        for column, key in KEYS.items():
            if r[key] is not None:
                assert found.setdefault((key.replace("origin_", "").replace("destination_", ""), r[column]),
                                        r[key]) == r[key]
    assert len({(d, k) for (d, _), k in found.items()}) == len(found)
    return found


def test_warehouse_keys_last(spark, inputs, tmp_path):
    labels = sorted(r[0] for r in inputs.reports.select("snapshot_id").distinct().collect())
    whole, parts = Warehouse(spark, f"{tmp_path}/whole"), Warehouse(spark, f"{tmp_path}/parts")
    whole.load(inputs)
    rows = whole.flights().collect()
    keys = key_map(rows)
    clean = clean_rows(inputs.reports)
    columns = [c for c in whole.flights().columns if c not in KEYS.values()]
    flights = whole.flights().select(*columns)
    assert flights.exceptAll(clean.select(*columns)).isEmpty() and len(rows) == clean.count()
    complete = {r.iata for r in complete_airports(inputs.airports).collect()}
    for r in rows:
        assert r.aircraft_key is not None and (r.airline_key is None) == (r.airline_iata is None)
        assert (r.origin_airport_key is None) == (r.origin_airport not in complete)
        assert (r.destination_airport_key is None) == (r.destination_airport not in complete)

    # The last snapshots first, then half of the reports of the others, then all of them.
    late = inputs.reports.where(F.col("snapshot_id") >= labels[5])
    parts.load(with_reports(inputs, late))
    early = key_map(parts.flights().collect())
    rest = inputs.reports.where(F.col("snapshot_id") < labels[5])
    parts.load(with_reports(inputs, rest.where("ingest_seq % 2 = 0")))
    parts.load(inputs, spark.createDataFrame([(x,) for x in labels[:5]], "snapshot_id string"))
    assert parts.flights().select(*columns).exceptAll(flights).isEmpty()
    assert parts.flights().count() == len(rows)
    now = key_map(parts.flights().collect())
    assert now.keys() == keys.keys() and all(now[code] == key for code, key in early.items())
    before = parts.registry().count()
    parts.load(inputs)
    assert parts.registry().count() == before and key_map(parts.flights().collect()) == now
    for name, code in (("aircraft", "aircraft_registration"), ("airline", "airline_iata"), ("airport", "airport_iata")):
        stored = {r[code]: r[f"{name}_key"] for r in parts.dimension(name).collect()}
        assert {c: k for (d, c), k in now.items() if d == f"{name}_key"}.items() <= stored.items()


def test_reports_that_land_after_a_merge_count(spark, inputs, tmp_path):
    names = airline_names(inputs.airlines)
    jobs = {
        "registry": lambda clean, path, seen: history.upsert_aircraft_registry(spark, clean, path, seen),
        "history": lambda clean, path, seen: history.upsert_aircraft_history(spark, clean, path, seen),
        "seen": lambda clean, path, seen: history.merge_airlines_seen(spark, clean, names, path, seen)}
    half = inputs.reports.where("ingest_seq % 2 = 0")
    # One snapshot loses all its flights: an earlier report without a registration shows up.
    gone = inputs.reports.agg(F.min("snapshot_id")).first()[0]
    all_reports = inputs.reports.withColumn("aircraft_registration", F.when(
        F.col("snapshot_id") != gone, F.col("aircraft_registration")))
    for name, job in jobs.items():
        for reports, path in ((half, "late"), (all_reports, "late"), (all_reports, "fresh")):
            rows = job(clean_flights(reports, inputs.details), f"{tmp_path}/{name}-{path}", reports.select("snapshot_id"))
            if path == "late":
                late = sorted(map(tuple, rows.collect()), key=repr)
        assert late == sorted(map(tuple, rows.collect()), key=repr), name


def great_circle(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, v)) for v in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_place_equals_comparing_all(spark):
    rng = random.Random(6)
    places = [(f"P{i:02}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(60)]
    places += [("POL", 90.0, 12.0), ("EAST", 10.0, 179.99), ("SAME", 48.0, 11.0), ("AAME", 48.0, 11.0)]
    points = [(0, 89.9, -170.0), (1, 10.0, -179.99), (2, 48.0, 11.0), (3, -90.0, 0.0), (4, 0.0, 180.0)]
    points += [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(5, 300)]
    found = nearest_place(spark.createDataFrame(points, "n int, latitude double, longitude double"),
                          spark.createDataFrame(places, "code string, latitude double, longitude double"), "code")
    rows = found.collect()
    assert len(rows) == len(points)
    for r in rows:
        km, code = min((great_circle((r.latitude, r.longitude), p[1:]), p[0]) for p in places)
        assert r.distance_km == pytest.approx(km, abs=1e-6) and r.code == code


def test_sketches_are_stored_by_day(spark, inputs, tmp_path):
    path = f"{tmp_path}/sketches"
    days = clean_rows(inputs.reports).withColumn("snapshot_id", F.concat(
        F.lit("2024030"), F.col("ingest_seq") % 3 + 4, F.lit("T0000")))
    sketches.store_daily_sketches(days, path)
    rebuilt = days.where("snapshot_id like '20240305%'")
    fewer = rebuilt.where(F.xxhash64("aircraft_registration") % 2 == 0)
    sketches.store_daily_sketches(fewer, path)
    for flights, part in ((days.where("snapshot_id not like '20240305%'").unionByName(fewer), None), (days, rebuilt)):
        if part is not None:
            sketches.store_daily_sketches(part, path)
        seen, want = {}, {}
        for s, a, r in sorted(map(tuple, flights.where("airline_iata is not null").select(
                "snapshot_id", "airline_iata", "aircraft_registration").distinct().collect())):
            seen.setdefault(a, set()).add(r)
            day = want.setdefault((s[:8], a), [set(), 0])
            day[0].add(r)
            day[1] = len(seen[a])
        rows = sketches.aircraft_to_date(sketches.read_daily_sketches(spark, path)).collect()
        assert {(r.day.strftime("%Y%m%d"), r.airline_iata) for r in rows} == set(want)
        for r in rows:
            own, total = want[r.day.strftime("%Y%m%d"), r.airline_iata]
            assert abs(r.aircraft - len(own)) <= max(1, 0.06 * len(own))
            assert abs(r.aircraft_to_date - total) <= max(1, 0.06 * total)
