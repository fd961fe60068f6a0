"""The flight layer: extract, clean, and the five star-schema tables.

Every table is built for all snapshots at once and carries ``snapshot_id``;
ids restart at 0 in every snapshot, and every dedup, join and numbering is
keyed by ``snapshot_id`` so one job can process any number of snapshots.

Data movement for one build:

- the dedup of reports per (snapshot, flight) shuffles on that key; the first
  detail of each flight is partitioned the same way, so the enrichment join
  adds no shuffle on the report side;
- numbering the clean flights shuffles on (snapshot, bucket of ingest_seq),
  never on the snapshot alone, so a huge snapshot is still spread out;
- airline and airport dimensions aggregate to distinct codes per snapshot
  before any join (map-side partial aggregation absorbs hot codes), and the
  lookups join as broadcasts because their size is fixed and Spark's own size
  estimate is checked against the broadcast threshold;
- the fact joins the dimensions on (snapshot, code); AQE turns those joins
  into broadcasts when the measured dimension size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import calendar_parts, empty_to_null, marker_to_null
from starforge.operators.numbering import sequential_ids, small_group_ids
from starforge.operators.rows import (
    first_per_key,
    first_value_per_key,
    keep_values,
    nullify_marker,
)
from starforge.session import materialize
from starforge.schemas import (
    AIRPORT_ATTRIBUTES,
    CLEAN_FLIGHT_COLUMNS,
    FLEET_TYPES,
    MISSING_MARKER,
    REPORT_STRING_COLUMNS,
    STAR_TABLES,
)
from starforge.sources.tables import Inputs

FLIGHT_KEY = ("snapshot_id", "flight_id")


# ---------------------------------------------------------------- extract ---

def first_details(details: DataFrame) -> DataFrame:
    """The first detail result (lowest ``ingest_seq``) of every flight and
    snapshot, with the missing marker as null. Later and repeated results are
    ignored."""
    first = first_per_key(details.select("snapshot_id", "flight_id", "ingest_seq",
                                         "aircraft_model", "aircraft_country_id"),
                          FLIGHT_KEY, ["ingest_seq"])
    return first.select(
        "snapshot_id", "flight_id",
        marker_to_null("aircraft_model", MISSING_MARKER).alias("aircraft_model"),
        marker_to_null("aircraft_country_id", MISSING_MARKER).alias("aircraft_country_id"),
    )


def enrich_details(reports: DataFrame, details: DataFrame) -> DataFrame:
    """Attach model and country from each flight's first detail result. A
    report without a detail keeps its row with nulls; details that match no
    report are dropped."""
    return reports.join(first_details(details), on=list(FLIGHT_KEY), how="left")


def in_fleet(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Reports of the requested aircraft types."""
    return keep_values(reports, "aircraft_code", fleet)


def extract_snapshot(reports: DataFrame, details: DataFrame,
                     fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """The extract step: distinct landed in-fleet reports of every snapshot,
    missing markers as null, enriched with their flight details and tagged
    with the type they were requested under. Reports repeating a flight within
    a snapshot are all kept."""
    rows = in_fleet(reports, fleet).distinct()
    rows = nullify_marker(rows, REPORT_STRING_COLUMNS, MISSING_MARKER)
    rows = enrich_details(rows, details).withColumn("aircraft_type", F.col("aircraft_code"))
    return rows.select(
        "snapshot_id", "ingest_seq", "flight_id", "heading", "altitude", "ground_speed",
        "origin_airport", "destination_airport", "airline_iata", "onground", "latitude",
        "longitude", "aircraft_registration", "aircraft_model", "aircraft_code",
        "aircraft_country_id", "aircraft_type", "time")


# ------------------------------------------------------------------ clean ---

def clean_rows(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """The rows of the clean snapshot without ids and details, in one scan.

    In-fleet reports with missing markers as null; per (snapshot, flight) only
    the first arriving report survives, and it is then dropped when it has no
    registration, so such a flight is lost even if a later report has one.
    """
    rows = nullify_marker(in_fleet(reports, fleet), REPORT_STRING_COLUMNS, MISSING_MARKER)
    rows = first_per_key(rows, FLIGHT_KEY, ["ingest_seq"])
    return rows.where(F.col("aircraft_registration").isNotNull())


def clean_flights(reports: DataFrame, details: DataFrame,
                  fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """The shared clean snapshot: ``clean_rows``, numbered 0..n-1 per snapshot in
    arrival order, with the model and country of their first detail result.
    """
    rows = clean_rows(reports, fleet)
    enriched = enrich_details(rows, details)
    # The detail join keeps every row, so the ids' bucket counts come from the
    # narrower frame before it.
    numbered = sequential_ids(enriched, ["snapshot_id"], "ingest_seq",
                              counts_from=rows.select("snapshot_id", "ingest_seq"))
    return numbered.select(*CLEAN_FLIGHT_COLUMNS)


# ---------------------------------------------------------------- lookups ---

def airline_names(airline_lookup: DataFrame) -> DataFrame:
    """One name per airline code: that of the lookup row with the lowest
    ``lookup_seq``, an empty name read as null. ``NA`` is an ordinary code."""
    first = first_value_per_key(airline_lookup.where(F.col("iata_code").isNotNull()),
                                ["iata_code"], "lookup_seq", ["name"])
    return first.select("iata_code", "lookup_seq", empty_to_null("name").alias("airline_name"))


def complete_airports(airport_lookup: DataFrame) -> DataFrame:
    """Per code, the first complete airport lookup row.

    A row is complete when all seven attributes are present and the
    coordinates are not NaN; incomplete rows are removed before choosing, so an
    incomplete first row never hides a later complete one.
    """
    complete = airport_lookup
    for c in AIRPORT_ATTRIBUTES:
        complete = complete.where(F.col(c).isNotNull())
    complete = complete.where(~F.isnan("latitude") & ~F.isnan("longitude"))
    return first_value_per_key(complete, ["iata"], "lookup_seq",
                               [c for c in AIRPORT_ATTRIBUTES if c != "iata"])


def airport_attributes(complete: DataFrame, code_col: str = "airport_iata") -> DataFrame:
    """A complete lookup renamed to the dimension's column names."""
    return complete.select(
        F.col("iata").alias(code_col),
        F.col("airport").alias("airport_name"),
        F.col("icao").alias("airport_icao"),
        F.col("latitude").alias("airport_latitude"),
        F.col("longitude").alias("airport_longitude"),
        F.col("region_name").alias("airport_region_name"),
        F.col("country_code").alias("airport_country_code"),
    )


# ------------------------------------------------------------- dimensions ---

def first_seen(clean: DataFrame, code_col: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``code_col`` per snapshot with the lowest
    ``ingest_seq`` of a clean flight carrying them (their first-seen order)."""
    return (clean.where(F.col(code_col).isNotNull())
            .groupBy("snapshot_id", F.col(code_col).alias(alias))
            .agg(F.min("ingest_seq").alias("first_seq")))


def airlines_dim(clean: DataFrame, airline_lookup: DataFrame) -> DataFrame:
    """One row per airline code flown in a snapshot, named from the lookup
    (null when unknown), ids 0..n-1 per snapshot in first-seen order."""
    codes = first_seen(clean, "airline_iata", "airline_iata")
    names = airline_names(airline_lookup).select(F.col("iata_code").alias("airline_iata"),
                                                 "airline_name")
    named = codes.join(names, on="airline_iata", how="left")
    return (small_group_ids(named, ["snapshot_id"], ["first_seq"])
            .select(*STAR_TABLES["airlines_dim"]))


def airports_dim(clean: DataFrame, airport_lookup: DataFrame,
                 destinations_need_origin: bool = False) -> DataFrame:
    """Origins, then destination-only airports, of every snapshot that have a
    complete lookup row; ids 0..n-1 per snapshot in that order, each part in
    first-seen order.

    With ``destinations_need_origin`` destinations are taken only from flights
    that also report an origin.
    """
    attrs = airport_attributes(complete_airports(airport_lookup))
    origins = (first_seen(clean, "origin_airport", "airport_iata")
               .join(attrs, on="airport_iata", how="left_semi"))
    dest_source = clean.where(F.col("origin_airport").isNotNull()) if destinations_need_origin \
        else clean
    destinations = (first_seen(dest_source, "destination_airport", "airport_iata")
                    .join(attrs, on="airport_iata", how="left_semi")
                    .join(origins.select("snapshot_id", "airport_iata"),
                          on=["snapshot_id", "airport_iata"], how="left_anti"))
    both = (origins.withColumn("role", F.lit(0))
            .unionByName(destinations.withColumn("role", F.lit(1))))
    # Attributes come last, so that only codes are moved for the ids.
    return (small_group_ids(both, ["snapshot_id"], ["role", "first_seq"])
            .join(attrs, on="airport_iata", how="inner")
            .select(*STAR_TABLES["airports_dim"]))


def datetimes_dim(clean: DataFrame) -> DataFrame:
    """One row per distinct report second per snapshot with its UTC calendar
    parts, ids 0..n-1 in first-seen order (not time order)."""
    seconds = first_seen(clean, "time", "utc")
    numbered = sequential_ids(seconds, ["snapshot_id"], "first_seq")
    return numbered.withColumns(calendar_parts("utc")).select(*STAR_TABLES["datetimes_dim"])


def aircrafts_dim(clean: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per clean flight: its id, registration, model, type and the key
    of its airline in the same snapshot (null without an airline). Rows are
    never merged, so a registration flown twice gives two rows."""
    keys = airlines.select("snapshot_id", "airline_iata", F.col("id").alias("airline_id"))
    return (clean.select("snapshot_id", "id", "aircraft_registration", "aircraft_model",
                         "aircraft_code", "airline_iata")
            .join(keys, on=["snapshot_id", "airline_iata"], how="left")
            .select(*STAR_TABLES["aircrafts_dim"]))


def flights_fact(clean: DataFrame, airports: DataFrame, datetimes: DataFrame) -> DataFrame:
    """One row per clean flight: six measures and the keys of its origin,
    destination, aircraft and time in the same snapshot. An unresolved code
    gives a null key and keeps the row."""
    origin = airports.select("snapshot_id", F.col("airport_iata").alias("origin_airport"),
                             F.col("id").alias("origin_airport_id"))
    destination = airports.select("snapshot_id",
                                  F.col("airport_iata").alias("destination_airport"),
                                  F.col("id").alias("destination_airport_id"))
    seconds = datetimes.select("snapshot_id", F.col("utc").alias("time"),
                               F.col("id").alias("datetimes_id"))
    return (clean.select("snapshot_id", "id", "heading", "altitude", "ground_speed", "onground",
                         "latitude", "longitude", "origin_airport", "destination_airport", "time")
            .join(origin, on=["snapshot_id", "origin_airport"], how="left")
            .join(destination, on=["snapshot_id", "destination_airport"], how="left")
            .join(seconds, on=["snapshot_id", "time"], how="left")
            .withColumn("aircraft_id", F.col("id"))
            .select(*STAR_TABLES["flights_fact"]))


# ------------------------------------------------------------ star schema ---

class StarSchema:
    """The clean flights and the five tables built from them.

    Tables are built on first use. With ``materialize`` the clean frame and
    each dimension are written once to the shared folder when first used,
    because the tables branch from the clean flights several times each (the
    airport dimension reads them three times and is joined twice by the
    fact); a job that needs only some tables writes only those.
    """

    def __init__(self, clean: DataFrame, airline_lookup: DataFrame | None = None,
                 airport_lookup: DataFrame | None = None,
                 destinations_need_origin: bool = False, materialize: bool = True,
                 **built: DataFrame) -> None:
        self._clean = clean
        self._airline_lookup = airline_lookup
        self._airport_lookup = airport_lookup
        self._strict = destinations_need_origin
        self._materialize = materialize
        self._built: dict[str, DataFrame] = dict(built)

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._built:
            df = build()
            self._built[name] = shared(df, name) if self._materialize else df
        return self._built[name]

    @property
    def clean(self) -> DataFrame:
        return self._keep("clean", lambda: self._clean)

    @property
    def airlines_dim(self) -> DataFrame:
        return self._keep("airlines_dim", lambda: airlines_dim(self.clean, self._airline_lookup))

    @property
    def airports_dim(self) -> DataFrame:
        return self._keep("airports_dim", lambda: airports_dim(
            self.clean, self._airport_lookup, self._strict))

    @property
    def datetimes_dim(self) -> DataFrame:
        return self._keep("datetimes_dim", lambda: datetimes_dim(self.clean))

    @property
    def aircrafts_dim(self) -> DataFrame:
        if "aircrafts_dim" not in self._built:
            self._built["aircrafts_dim"] = aircrafts_dim(self.clean, self.airlines_dim)
        return self._built["aircrafts_dim"]

    @property
    def flights_fact(self) -> DataFrame:
        if "flights_fact" not in self._built:
            self._built["flights_fact"] = flights_fact(self.clean, self.airports_dim,
                                                       self.datetimes_dim)
        return self._built["flights_fact"]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def shared(df: DataFrame, label: str = "clean_flights") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so every plan
    that branches from it reuses the written rows (see ``materialize``)."""
    return materialize(df, label)


def build_star(inputs: Inputs, fleet: Sequence[str] = FLEET_TYPES,
               destinations_need_origin: bool = False, materialize: bool = True) -> StarSchema:
    """The star schema of every snapshot in ``inputs``, built from one clean
    frame (see ``StarSchema``)."""
    return StarSchema(clean_flights(inputs.reports, inputs.details, fleet), inputs.airlines,
                      inputs.airports, destinations_need_origin, materialize)


def star_schema(star: StarSchema) -> DataFrame:
    """The fact joined back to its four dimensions, all joins within one
    snapshot: one row per fact row with codes and names instead of keys."""
    aircraft = star.aircrafts_dim.select(
        "snapshot_id", F.col("id").alias("aircraft_id"), "aircraft_registration",
        "aircraft_model", "aircraft_code", "airline_id")
    airlines = star.airlines_dim.select("snapshot_id", F.col("id").alias("airline_id"),
                                        "airline_iata", "airline_name")
    origin = star.airports_dim.select("snapshot_id", F.col("id").alias("origin_airport_id"),
                                      F.col("airport_iata").alias("origin_iata"),
                                      F.col("airport_name").alias("origin_name"))
    destination = star.airports_dim.select(
        "snapshot_id", F.col("id").alias("destination_airport_id"),
        F.col("airport_iata").alias("destination_iata"),
        F.col("airport_name").alias("destination_name"))
    seconds = star.datetimes_dim.select("snapshot_id", F.col("id").alias("datetimes_id"), "utc")
    return (star.flights_fact
            .join(aircraft, on=["snapshot_id", "aircraft_id"], how="left")
            .join(airlines, on=["snapshot_id", "airline_id"], how="left")
            .join(origin, on=["snapshot_id", "origin_airport_id"], how="left")
            .join(destination, on=["snapshot_id", "destination_airport_id"], how="left")
            .join(seconds, on=["snapshot_id", "datetimes_id"], how="left")
            .select("snapshot_id", "aircraft_id", "heading", "altitude", "ground_speed",
                    "onground", "latitude", "longitude", "aircraft_registration",
                    "aircraft_model", "aircraft_code", "airline_iata", "airline_name",
                    "origin_iata", "origin_name", "destination_iata", "destination_name", "utc"))
