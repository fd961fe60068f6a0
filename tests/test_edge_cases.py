"""A hand-built snapshot whose star schema was worked out by hand, plus time
zone, far-future epochs, empty input and the numbering operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starforge.operators.numbering import sequential_ids
from starforge.plans.star import build_star
from starforge.schemas import (
    AIRLINE_LOOKUP_SCHEMA,
    AIRPORT_LOOKUP_SCHEMA,
    DETAIL_SCHEMA,
    REPORT_SCHEMA,
)
from starforge.sources.tables import Inputs

T0 = 1_700_000_000  # 2023-11-14 22:13:20 UTC
RECEIVED = dt.datetime(2023, 11, 14, 22, 30, tzinfo=dt.UTC)


def report(seq, flight, reg, airline, origin, dest, time, code="E190", snapshot="20231114T2230"):
    return (seq, snapshot, flight, 90, 30000, 400, origin, dest, airline, 0, 10.0, 20.0, reg,
            code, time, RECEIVED)


@pytest.fixture(scope="module")
def star(spark):
    reports = spark.createDataFrame([
        report(0, "f1", "R1", "XA", "BBB", "AAA", T0 + 5),
        report(1, "f1", "R9", "XB", "AAA", "BBB", T0 + 9),
        report(2, "f2", "N/A", "XA", "AAA", "BBB", T0),
        report(3, "f2", "R2", "XA", "AAA", "BBB", T0),
        report(4, "f3", "R3", "NA", "N/A", "CCC", T0),
        report(5, "f4", "R1", "QQ", "DDD", "ZZZ", T0 + 5),
        report(6, "f5", "R5", "N/A", "AAA", "N/A", None),
        report(7, "f6", "R7", "XA", "AAA", "BBB", T0, code="A320"),
    ], REPORT_SCHEMA)
    details = spark.createDataFrame([], DETAIL_SCHEMA)
    airlines = spark.createDataFrame([
        (1, "XA", None, "Alpha", None), (2, "XB", None, "Beta", None),
        (3, "NA", None, "November", None)], AIRLINE_LOOKUP_SCHEMA)
    airports = spark.createDataFrame([
        (1, "AAA", None, "A1", 1.0, 1.0, "R", "US"),
        (2, "AAA", "KAAA", "A2", 1.0, 1.0, "R", "US"),
        (3, "AAA", "KAAA", "A3", 1.0, 1.0, "R", "US"),
        (4, "BBB", "KBBB", "B", 2.0, 2.0, "R", "US"),
        (5, "CCC", "FCCC", "C", 3.0, 3.0, "R", "NA"),
        (6, "DDD", "KDDD", "D", 4.0, 4.0, None, "US")], AIRPORT_LOOKUP_SCHEMA)
    return Inputs(reports, details, airlines, airports)


def test_airlines_dim(star):
    got = build_star(star).airlines_dim.orderBy("id").collect()
    assert [(r.id, r.airline_iata, r.airline_name) for r in got] == [
        (0, "XA", "Alpha"), (1, "NA", "November"), (2, "QQ", None)]


def test_airports_dim_both_variants(star):
    got = build_star(star).airports_dim.orderBy("id").collect()
    assert [(r.id, r.airport_iata, r.airport_name) for r in got] == [
        (0, "BBB", "B"), (1, "AAA", "A2"), (2, "CCC", "C")]
    assert got[2].airport_country_code == "NA"
    strict = build_star(star, destinations_need_origin=True).airports_dim.orderBy("id").collect()
    assert [r.airport_iata for r in strict] == ["BBB", "AAA"]


def test_datetimes_and_aircraft(star):
    s = build_star(star)
    assert [(r.id, r.utc) for r in s.datetimes_dim.orderBy("id").collect()] == [
        (0, T0 + 5), (1, T0)]
    assert [(r.id, r.aircraft_registration, r.airline_id)
            for r in s.aircrafts_dim.orderBy("id").collect()] == [
        (0, "R1", 0), (1, "R3", 1), (2, "R1", 2), (3, "R5", None)]


def test_fact_keys(star):
    got = build_star(star).flights_fact.orderBy("aircraft_id").collect()
    assert [(r.origin_airport_id, r.destination_airport_id, r.aircraft_id, r.datetimes_id)
            for r in got] == [(0, 1, 0, 0), (None, 2, 1, 1), (None, None, 2, 0), (1, None, 3, None)]


def test_calendar_parts_ignore_session_zone_and_pass_2038(spark):
    far = 4_102_444_799  # 2099-12-31 23:59:59 UTC
    reports = spark.createDataFrame([report(0, "f1", "R1", "XA", "BBB", "AAA", far)],
                                    REPORT_SCHEMA)
    empty_details = spark.createDataFrame([], DETAIL_SCHEMA)
    empty_lookup = spark.createDataFrame([], AIRLINE_LOOKUP_SCHEMA)
    empty_airports = spark.createDataFrame([], AIRPORT_LOOKUP_SCHEMA)
    inputs = Inputs(reports, empty_details, empty_lookup, empty_airports)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = build_star(inputs).datetimes_dim.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.year, row.month, row.day, row.hour, row.minute, row.second) == (
        2099, 12, 31, 23, 59, 59)


def test_empty_input_gives_empty_typed_tables(spark):
    empty = Inputs(spark.createDataFrame([], REPORT_SCHEMA),
                   spark.createDataFrame([], DETAIL_SCHEMA),
                   spark.createDataFrame([], AIRLINE_LOOKUP_SCHEMA),
                   spark.createDataFrame([], AIRPORT_LOOKUP_SCHEMA))
    s = build_star(empty)
    for name, df in s.tables().items():
        assert df.count() == 0, name
    assert dict(s.flights_fact.dtypes)["aircraft_id"] == "bigint"


@pytest.mark.parametrize("bucket", [1, 2, 3, 7, 1 << 20])
def test_sequential_ids_equal_global_numbering(spark, bucket):
    # Sparse, unordered sequence numbers in three groups of very different size.
    rows = [Row(g=f"s{i % 3 if i % 10 else 0}", seq=i * 7919 % 100_003) for i in range(600)]
    df = spark.createDataFrame(rows).dropDuplicates(["g", "seq"])
    got = sequential_ids(df, ["g"], "seq", bucket_size=bucket)
    from pyspark.sql import Window
    want = df.withColumn("id", F.row_number().over(Window.partitionBy("g").orderBy("seq")) - 1)
    assert sorted(map(tuple, got.select("g", "seq", "id").collect())) == \
        sorted(map(tuple, want.select("g", "seq", "id").collect()))
