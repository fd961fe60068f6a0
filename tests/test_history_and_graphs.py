"""Merge laws of the cumulative tables, graph jobs against brute force, the
approximate jobs against their bounds, and held-out accuracy of imputation."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.operators.versions import VersionedTable
from starforge.plans import history, imputation, network, sketches
from starforge.plans.star import airline_names, clean_flights
from starforge.sources.tables import Inputs


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    i = Inputs.load(spark, small_dir)
    return clean_flights(i.reports, i.details).cache()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _labels(clean):
    return sorted(r[0] for r in clean.select("snapshot_id").distinct().collect())


def test_registry_merge_laws(spark, clean):
    cols = ["aircraft_registration", "first_seen", "last_seen", "snapshots", "airline_iata",
            "aircraft_code", "aircraft_model"]
    labels = _labels(clean)
    once = tempfile.mkdtemp(prefix="run-reg-") + "/t"
    full = _rows(history.upsert_aircraft_registry(spark, clean, once), cols)
    again = _rows(history.upsert_aircraft_registry(spark, clean, once), cols)
    assert again == full
    chunked = tempfile.mkdtemp(prefix="run-reg-") + "/t"
    # Out of order on purpose: the registry merge does not depend on order.
    for part in (labels[6:], labels[:3], labels[3:6]):
        out = history.upsert_aircraft_registry(
            spark, clean.where(F.col("snapshot_id").isin(part)), chunked)
    assert _rows(out, cols) == full


def test_airlines_seen_merge_laws(spark, small_dir, clean):
    names = airline_names(Inputs.load(spark, small_dir).airlines)
    labels = _labels(clean)
    one = tempfile.mkdtemp(prefix="run-seen-") + "/t"
    full = _rows(history.merge_airlines_seen(spark, clean, names, one), ["airline_iata",
                                                                         "snapshots"])
    split = tempfile.mkdtemp(prefix="run-seen-") + "/t"
    for part in (labels[:5], labels[5:], labels):
        out = history.merge_airlines_seen(spark, clean.where(F.col("snapshot_id").isin(part)),
                                          names, split)
    assert _rows(out, ["airline_iata", "snapshots"]) == full


def test_history_merged_in_any_order_equals_one_pass(spark, clean):
    cols = list(history.HISTORY_COLUMNS)
    whole = _rows(history.aircraft_history(history.representatives(clean)), cols)
    labels = _labels(clean)
    path = tempfile.mkdtemp(prefix="run-hist-") + "/t"
    for part in (labels[4:9], labels[9:], labels[:4]):
        out = history.upsert_aircraft_history(spark, clean.where(F.col("snapshot_id").isin(part)),
                                              path)
    assert _rows(out, cols) == whole


def test_merge_stopped_before_its_commit_is_repeated(spark, clean, monkeypatch):
    labels = _labels(clean)
    path = tempfile.mkdtemp(prefix="run-reg-") + "/t"
    history.upsert_aircraft_registry(spark, clean.where(F.col("snapshot_id") == labels[0]), path)
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.upsert_aircraft_registry(spark, clean, path)
    out = history.upsert_aircraft_registry(
        spark, clean.where(F.col("snapshot_id") != labels[0]), path)
    fresh = history.upsert_aircraft_registry(spark, clean, path + "-fresh")
    assert _rows(out, out.columns) == _rows(fresh, out.columns)


def test_long_path_is_one_component(spark):
    n = 300
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(n).withColumnRenamed("id", "v"), edges)
    assert labels.where("component = 0").count() == n


def _edges(clean):
    return [(r.src, r.dst, r.w) for r in network.routes(clean).collect()]


def _vertices(clean):
    return sorted(r.v for r in network.airports(clean).collect())


def test_components_match_union_find(clean):
    verts, edges = _vertices(clean), _edges(clean)
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for u, v, _ in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    want = sorted((v, min(g), len(g)) for g in groups.values() for v in g)
    got = sorted(tuple(r) for r in network.route_network_components(clean).collect())
    assert got == want


def test_hops_match_breadth_first_search(clean):
    verts, edges = _vertices(clean), _edges(clean)
    adj = defaultdict(set)
    for u, v, _ in edges:
        adj[u].add(v)
    source = max(verts, key=lambda v: (len(adj[v]), v))
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = dict(tuple(r) for r in network.hops_from_airport(clean, source).collect())
    assert got == dist
    assert network.hops_from_airport(clean, "no such code").count() == 0


def test_hub_rank_solves_the_linear_system(clean):
    verts, edges = _vertices(clean), _edges(clean)
    idx = {v: i for i, v in enumerate(verts)}
    n, d = len(verts), 0.85
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in verts])
    # r = (1-d)/N + d (M r + (dangling . r)/N), summing to 1.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = dict(tuple(x) for x in network.airport_hub_rank(clean).collect())
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[v] - r[idx[v]]) for v in verts) < 1e-9


def test_approximate_jobs_keep_their_bounds(clean):
    exact = {(r.day, r.airline_iata): r.n for r in (
        clean.where("airline_iata is not null").withColumn("day", F.to_date(F.substring(
            "snapshot_id", 1, 8), "yyyyMMdd")).groupBy("day", "airline_iata")
        .agg(F.count_distinct("aircraft_registration").alias("n")).collect())}
    approx = {(r.day, r.airline_iata): r.aircraft
              for r in sketches.approx_distinct_aircraft_daily(clean).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.06 * n
    alts = defaultdict(list)
    for r in clean.where("onground = 0 and altitude is not null").select(
            "aircraft_code", "altitude").collect():
        alts[r.aircraft_code].append(r.altitude)
    for r in sketches.approx_altitude_quantiles(clean).collect():
        values = sorted(alts[r.aircraft_code])
        n = len(values)
        assert r.reports == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_imputation_beats_the_majority_baseline(clean):
    # Hold out single reports: the flight's other snapshots stay in training,
    # as when a flight reports its destination in some snapshots only.
    known = clean.where("destination_airport is not null")
    held = known.where(F.abs(F.hash("snapshot_id", "flight_id")) % 5 == 0)
    train = known.join(held.select("snapshot_id", "id"), ["snapshot_id", "id"], "left_anti")
    pred = imputation.fit_and_predict(train, held.withColumnRenamed("destination_airport",
                                                                    "truth"))
    rows = pred.select("truth", "predicted_destination").collect()
    accuracy = sum(r.truth == r.predicted_destination for r in rows) / len(rows)
    top = train.groupBy("destination_airport").count().orderBy(F.desc("count")).first()[0]
    baseline = sum(r.truth == top for r in rows) / len(rows)
    assert accuracy > baseline


def test_daily_sketches_merge_over_days(clean):
    merged = {r.airline_iata: r.aircraft for r in sketches.merge_aircraft_sketches(
        sketches.daily_aircraft_sketches(clean)).collect()}
    exact = {r.airline_iata: r.n for r in clean.where("airline_iata is not null")
             .groupBy("airline_iata").agg(F.count_distinct("aircraft_registration").alias("n"))
             .collect()}
    assert merged.keys() == exact.keys()
    for code, n in exact.items():
        assert merged[code] == n if n <= 100 else abs(merged[code] - n) <= 0.06 * n


def test_no_prediction_is_the_flight_s_own_origin(clean):
    found = imputation.impute_missing_destination(clean)
    assert found.where("predicted_destination IS NOT NULL").count() > 0
    assert found.where("predicted_destination = origin_airport").isEmpty()
