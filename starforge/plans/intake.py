"""Report- and lookup-level steps of the extract and clean stages, exposed on
their own so each can be inspected or reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.rows import (
    first_n_per_group,
    first_per_key,
    keep_values,
    nullify_empty,
    nullify_marker,
)
from starforge.plans.star import (
    FLIGHT_KEY,
    airline_names,
    airport_attributes,
    complete_airports,
    in_fleet,
)
from starforge.schemas import FEED_CAP, FLEET_TYPES, MISSING_MARKER, REPORT_STRING_COLUMNS

REQUIRED_FIELDS = ("aircraft_registration", "airline_iata", "origin_airport",
                   "destination_airport")


def filter_fleet(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Reports whose type is one of ``fleet`` exactly; repeats kept."""
    return keep_values(reports, "aircraft_code", fleet)


def sentinel_to_null(reports: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """The feed's missing marker as null in every string column of the reports."""
    return nullify_marker(reports, REPORT_STRING_COLUMNS, marker)


def require_not_null(reports: DataFrame, field: str = "aircraft_registration") -> DataFrame:
    """Reports, markers nulled, that carry ``field``."""
    if field not in REQUIRED_FIELDS:
        raise ValueError(f"field must be one of {REQUIRED_FIELDS}")
    return sentinel_to_null(reports).where(F.col(field).isNotNull())


def dedup_first(reports: DataFrame) -> DataFrame:
    """The first arriving report of every flight in every snapshot, unchanged."""
    return first_per_key(reports, FLIGHT_KEY, ["ingest_seq"])


def cap_per_type(reports: DataFrame, n: int = FEED_CAP, fleet: Sequence[str] = FLEET_TYPES
                 ) -> DataFrame:
    """The first ``n`` distinct in-fleet reports per snapshot and type, as
    the feed's per-request cap returns them."""
    rows = in_fleet(reports, fleet).select("ingest_seq", "snapshot_id", "flight_id",
                                           "aircraft_code").distinct()
    # Ranges of arrivals first, so that a very large group is trimmed by many tasks.
    parts = first_n_per_group(rows.withColumn("part", F.shiftright("ingest_seq", 20)),
                              ["snapshot_id", "aircraft_code", "part"], ["ingest_seq"], n)
    ranked = first_n_per_group(parts.drop("part", "rank"), ["snapshot_id", "aircraft_code"], ["ingest_seq"], n)
    return ranked.select("ingest_seq", "snapshot_id", "flight_id", "aircraft_code",
                         F.col("rank").cast("int").alias("rank"))


def tag_aircraft_type(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Each in-fleet report labelled with the type it was requested under,
    taken from the row itself."""
    return (filter_fleet(reports, fleet)
            .select("ingest_seq", "snapshot_id", "flight_id", "aircraft_code",
                    F.col("aircraft_code").alias("aircraft_type")))


def quarantine_reports(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Every distinct report the clean step drops, with the first reason that
    applies: ``out_of_fleet``, ``duplicate_flight`` or ``missing_registration``.

    The earliest report of each flight is found with an aggregation and joined
    back, rather than with a window, so a flight with a huge number of reports
    is split across tasks by AQE's skew-join handling.
    """
    known = sentinel_to_null(reports.select("ingest_seq", *FLIGHT_KEY, "aircraft_code", "aircraft_registration"))
    # Copies of a report share its number, so these few columns tell reports apart.
    rows = known.select("ingest_seq", *FLIGHT_KEY,
                        F.coalesce(F.col("aircraft_code").isin(list(fleet)), F.lit(False)).alias("_in_fleet"),
                        F.col("aircraft_registration").isNotNull().alias("_registered")).distinct()
    firsts = (known.where(F.col("aircraft_code").isin(list(fleet))).groupBy(*FLIGHT_KEY)
              .agg(F.min("ingest_seq").alias("_first_seq"))
              .withColumnsRenamed({"snapshot_id": "_s", "flight_id": "_f"}))
    same_flight = (F.col("snapshot_id") == F.col("_s")) & F.col("flight_id").eqNullSafe(F.col("_f"))
    flagged = rows.join(firsts, on=same_flight, how="left").drop("_s", "_f")
    reason = (F.when(~F.col("_in_fleet"), "out_of_fleet")
              .when(F.col("ingest_seq") > F.col("_first_seq"), "duplicate_flight")
              .when(~F.col("_registered"), "missing_registration"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("ingest_seq", "snapshot_id", "flight_id", "reason"))


def require_complete(airport_lookup: DataFrame) -> DataFrame:
    """Per airport code, the first lookup row that has all seven attributes."""
    return complete_airports(airport_lookup).select(
        "lookup_seq", "iata", "icao", "airport", "latitude", "longitude", "region_name",
        "country_code")


def empty_to_null(airline_lookup: DataFrame) -> DataFrame:
    """The airline lookup with an exactly-empty name as null."""
    return nullify_empty(airline_lookup, ["name"])


def lookup_airline(reports: DataFrame, airline_lookup: DataFrame,
                   fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Every airline code of in-fleet reports with its lookup name; unknown
    codes keep a row with no name and ``known`` false."""
    codes = (sentinel_to_null(filter_fleet(reports, fleet))
             .where(F.col("airline_iata").isNotNull())
             .select("airline_iata").distinct())
    names = airline_names(airline_lookup).select(
        F.col("iata_code").alias("airline_iata"), "airline_name", F.lit(True).alias("_known"))
    return (codes.join(names, on="airline_iata", how="left")
            .select("airline_iata", "airline_name",
                    F.coalesce("_known", F.lit(False)).alias("known")))


def lookup_airport(clean: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Complete lookup attributes of every airport code used as origin or
    destination by clean flights; codes without a complete row drop out."""
    attrs = airport_attributes(complete_airports(airport_lookup))
    origins = clean.where(F.col("origin_airport").isNotNull()).select(
        F.lit("origin").alias("role"), F.col("origin_airport").alias("airport_iata"))
    destinations = clean.where(F.col("destination_airport").isNotNull()).select(
        F.lit("destination").alias("role"), F.col("destination_airport").alias("airport_iata"))
    codes = origins.unionByName(destinations).distinct()
    return codes.join(attrs, on="airport_iata", how="inner").select(
        "role", "airport_iata", "airport_name", "airport_icao", "airport_latitude",
        "airport_longitude", "airport_region_name", "airport_country_code")
