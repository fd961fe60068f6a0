"""Declared schemas of the landed inputs and of the published star schema,
plus the constraint spec declared for the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine regional-jet type codes the feed is polled for, in request order.
FLEET_TYPES = ("E170", "E75L", "E75S", "E190", "E290", "E195", "E295", "E135", "E145")

# The feed's spelling of a missing value.
MISSING_MARKER = "N/A"

# Per-request cap of the feed, in flights.
FEED_CAP = 1500

# Minutes between two scheduled snapshot runs.
SNAPSHOT_INTERVAL_MINUTES = 30

# Format of a snapshot label: the UTC run time to the minute.
SNAPSHOT_LABEL_FORMAT = "yyyyMMdd'T'HHmm"

REPORT_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("ground_speed", T.IntegerType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("onground", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("aircraft_registration", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

REPORT_STRING_COLUMNS = tuple(
    f.name for f in REPORT_SCHEMA.fields
    if isinstance(f.dataType, T.StringType) and f.name != "snapshot_id"
)

DETAIL_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("aircraft_model", T.StringType()),
    T.StructField("aircraft_country_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

AIRLINE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("lookup_seq", T.LongType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
])

AIRPORT_LOOKUP_SCHEMA = T.StructType([
    T.StructField("lookup_seq", T.LongType()),
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("airport", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

# The seven attributes an airport lookup row must carry to be used.
AIRPORT_ATTRIBUTES = ("iata", "icao", "airport", "latitude", "longitude", "region_name",
                      "country_code")

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_name", T.StringType()),
    T.StructField("parent_zone", T.StringType()),
    T.StructField("tl_y", T.DoubleType()),
    T.StructField("tl_x", T.DoubleType()),
    T.StructField("br_y", T.DoubleType()),
    T.StructField("br_x", T.DoubleType()),
])

CLEAN_FLIGHT_COLUMNS = (
    "snapshot_id", "id", "ingest_seq", "flight_id", "heading", "altitude", "ground_speed",
    "origin_airport", "destination_airport", "airline_iata", "onground", "latitude",
    "longitude", "aircraft_registration", "aircraft_model", "aircraft_code",
    "aircraft_country_id", "time",
)

# Published star schema: table name -> columns in emitted order (snapshot_id
# is the partition of every table and comes first).
STAR_TABLES = {
    "flights_fact": ("snapshot_id", "heading", "altitude", "ground_speed", "onground",
                     "latitude", "longitude", "origin_airport_id", "destination_airport_id",
                     "aircraft_id", "datetimes_id"),
    "aircrafts_dim": ("snapshot_id", "id", "aircraft_registration", "aircraft_model",
                      "aircraft_code", "airline_id"),
    "airlines_dim": ("snapshot_id", "id", "airline_iata", "airline_name"),
    "airports_dim": ("snapshot_id", "id", "airport_iata", "airport_name", "airport_icao",
                     "airport_latitude", "airport_longitude", "airport_region_name",
                     "airport_country_code"),
    "datetimes_dim": ("snapshot_id", "id", "utc", "year", "month", "day", "hour", "minute",
                      "second"),
}

# Dimensions are published before the fact so that a reader never sees a fact
# whose keys point at a table not yet written.
PUBLISH_ORDER = ("airlines_dim", "aircrafts_dim", "airports_dim", "datetimes_dim",
                 "flights_fact")

STAR_SCHEMAS = {
    "flights_fact": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("heading", T.IntegerType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("ground_speed", T.IntegerType()),
        T.StructField("onground", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("origin_airport_id", T.LongType()),
        T.StructField("destination_airport_id", T.LongType()),
        T.StructField("aircraft_id", T.LongType()),
        T.StructField("datetimes_id", T.LongType()),
    ]),
    "aircrafts_dim": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("aircraft_registration", T.StringType()),
        T.StructField("aircraft_model", T.StringType()),
        T.StructField("aircraft_code", T.StringType()),
        T.StructField("airline_id", T.LongType()),
    ]),
    "airlines_dim": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("airline_iata", T.StringType()),
        T.StructField("airline_name", T.StringType()),
    ]),
    "airports_dim": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("airport_iata", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("airport_icao", T.StringType()),
        T.StructField("airport_latitude", T.DoubleType()),
        T.StructField("airport_longitude", T.DoubleType()),
        T.StructField("airport_region_name", T.StringType()),
        T.StructField("airport_country_code", T.StringType()),
    ]),
    "datetimes_dim": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("utc", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
    ]),
}

# Declared string widths of the star schema: (table, column, width).
DECLARED_WIDTHS = (
    ("conform_aircrafts_dim", "aircraft_registration", 128),
    ("conform_aircrafts_dim", "aircraft_model", 128),
    ("conform_aircrafts_dim", "aircraft_code", 6),
    ("conform_aircrafts_dim", "aircraft_country_id", 2),
    ("airports_dim", "airport_name", 128),
    ("airports_dim", "airport_iata", 3),
    ("airports_dim", "airport_icao", 4),
    ("airports_dim", "airport_region_name", 128),
    ("airports_dim", "airport_country_code", 2),
    ("conform_airlines_dim", "airline_iata", 2),
    ("conform_airlines_dim", "airline_name", 128),
    ("conform_airlines_dim", "airline_country", 128),
)

# Declared unique columns of the dimensions: (table, column).
DECLARED_UNIQUE = (
    ("airports_dim", "airport_name"),
    ("airports_dim", "airport_iata"),
    ("airports_dim", "airport_icao"),
    ("airlines_dim", "airline_iata"),
    ("datetimes_dim", "utc"),
)

# Declared non-null columns: (table, column).
DECLARED_NOT_NULL = (("airlines_dim", "airline_iata"),)

# Tables whose id is the declared primary key, in report order.
PRIMARY_KEY_TABLES = ("conform_flights_facts", "aircrafts_dim", "airlines_dim", "airports_dim",
                      "datetimes_dim")

# Declared references, each checked within one snapshot:
# (referring table, referring column, referenced table, referenced column).
DECLARED_REFERENCES = (
    ("flights_fact", "origin_airport_id", "airports_dim", "id"),
    ("flights_fact", "destination_airport_id", "airports_dim", "id"),
    ("flights_fact", "datetimes_id", "datetimes_dim", "id"),
    ("aircrafts_dim", "airline_id", "airlines_dim", "id"),
    ("aircrafts_dim", "id", "flights_fact", "aircraft_id"),
    ("flights_fact", "aircraft_id", "aircrafts_dim", "id"),
)

CHECK_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])
