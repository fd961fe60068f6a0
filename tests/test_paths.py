"""Flight paths: order of points, crossings of the 180th meridian, and the GeoJSON written."""

from __future__ import annotations

import json

from starforge.plans import paths

# Positions made up for this test: flight, time, ingest_seq, longitude, latitude.
POSITIONS = [
    ("plain", 30, 1, 3.0, 30.0), ("plain", 10, 2, 1.0, 10.0), ("plain", 10, 1, 1.0, 9.0),
    ("plain", 20, 9, 1.0, 10.0), ("plain", 40, 1, None, 1.0), ("plain", None, 1, 5.0, 5.0),
    ("east", 1, 1, 170.0, 0.0), ("east", 2, 1, -160.0, 30.0), ("east", 3, 1, 178.0, 8.0),
    ("edge", 1, 1, 180.0, 5.0), ("edge", 2, 1, -180.0, 7.0),
    ("half", 1, 1, 90.0, 0.0), ("half", 2, 1, -90.0, 0.0),
    ("single", 1, 1, 0.0, 0.0), ("single", 2, 1, 181.0, 0.0), ("single", 3, 1, 0.0, float("nan")),
    (None, 1, 1, 0.0, 0.0), (None, 2, 1, 1.0, 0.0),
]
PATHS = {
    "plain": [[[1.0, 9.0], [1.0, 10.0], [1.0, 10.0], [3.0, 30.0]]],
    "east": [[[170.0, 0.0], [180.0, 10.0]], [[-180.0, 10.0], [-160.0, 30.0], [-180.0, 10.0]],
             [[180.0, 10.0], [178.0, 8.0]]],
    "edge": [[[180.0, 5.0], [180.0, 5.0]], [[-180.0, 5.0], [-180.0, 7.0]]],
    "half": [[[90.0, 0.0], [-90.0, 0.0]]],
}


def test_paths_are_drawn_and_exported(spark, tmp_path):
    clean = spark.createDataFrame(
        POSITIONS, "flight_id string, time long, ingest_seq long, longitude double, latitude double")
    found = paths.flight_paths(clean)
    assert {r.flight_id: r.path for r in found.collect()} == PATHS
    out = tmp_path / "paths"
    paths.write_geojson(found, str(out))
    assert {r.flight_id: r.path for r in paths.read_geojson(spark, str(out)).collect()} == PATHS
    features = [json.loads(line) for part in out.glob("part-*") for line in part.read_text().splitlines()]
    assert {f["properties"]["flight_id"]: f["geometry"] for f in features} == {
        name: {"type": "MultiLineString", "coordinates": path} for name, path in PATHS.items()}
    assert {f["type"] for f in features} == {"Feature"}


def test_no_positions_give_no_paths(spark):
    none = spark.createDataFrame(
        [], "flight_id string, time long, ingest_seq long, longitude double, latitude double")
    assert paths.flight_paths(none).isEmpty()
