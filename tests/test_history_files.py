"""History files that are made up here: a registration that flies twice, numbers with a
fraction, text that needs quotes, and a table without rows."""

from __future__ import annotations

from starforge import jobs
from starforge.schemas import STAR_SCHEMAS

FILES = {
    "2024-01-01 00:30": {
        "airlines_dim": 'id,airline_iata,airline_name\n0,AA,"One, ""Two""\nThree"\n1,BB,\n',
        "aircrafts_dim": "id,aircraft_registration,aircraft_model,aircraft_code,airline_id\n"
                         "0,R1, spaced ,B738,0.0\n1,R2,,B738,\n2,R1,M,B738,1.0\n",
        "airports_dim": "id,airport_iata,airport_name,airport_icao,airport_latitude,airport_longitude,"
                        "airport_region_name,airport_country_code\n0,XXX,X,XXXX,1.5,2.5,R,NA\n",
        "datetimes_dim": None,
        "flights_fact": "heading,altitude,ground_speed,onground,latitude,longitude,origin_airport_id,"
                        "destination_airport_id,aircraft_id,datetimes_id\n"
                        "10.0,1,2,0,0.1,-0.2,0.0,,0,0\n,3,4,1,,5.0,,0.0,2,1\n30.0,5,6,0,1.0,1.0,,,1,0\n"},
}


def _write(folder):
    for minute, tables in FILES.items():
        (folder / minute).mkdir(parents=True)
        for name, text in tables.items():
            header = ",".join(f.name for f in STAR_SCHEMAS[name].fields if f.name != "snapshot_id")
            text = text or f"{header}\n"
            assert text.startswith(f"{header}\n"), header
            (folder / minute / f"{name}.csv").write_text(text, newline="")


def test_facts_find_their_aircraft_by_position(spark, tmp_path):
    _write(tmp_path / "runs")
    rows = jobs.import_published_history(spark, str(tmp_path / "runs")).orderBy("aircraft_id").collect()
    assert [(r.snapshot_id, r.aircraft_id, r.aircraft_registration, r.aircraft_model, r.heading) for r in rows] == [
        ("20240101T0030", 0, "R1", " spaced ", 10), ("20240101T0030", 1, "R2", None, None),
        ("20240101T0030", 2, "R1", "M", 30)]
    assert [r.airline_name for r in rows] == ['One, "Two"\nThree', None, None]
    assert [(r.airline_iata, r.origin_iata, r.destination_iata, r.latitude, r.utc) for r in rows] == [
        ("AA", "XXX", None, 0.1, None), (None, None, "XXX", None, None), ("BB", None, None, 1.0, None)]
