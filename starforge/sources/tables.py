"""Readers for the landed tables, each with its declared schema.

Columns are always bound by name. Position reports are read as landed and then
conformed with ``try_cast``: a record whose value cannot take its declared type
is set aside in a quarantine with the offending columns instead of becoming a
row with a silently nulled value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import empty_to_null, marker_to_null
from starforge.schemas import (
    AIRLINE_LOOKUP_SCHEMA,
    AIRPORT_LOOKUP_SCHEMA,
    DETAIL_SCHEMA,
    MISSING_MARKER,
    REPORT_SCHEMA,
    ZONE_SCHEMA,
)

# So many snapshots are named one by one in a filter.
NAMED_SNAPSHOTS = 500

TABLE_NAMES = ("position_reports", "flight_details", "airline_codes", "airport_codes", "zones")


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_landed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        # Every field as text first, so type problems surface in conform().
        return reader.option("primitivesAsString", "true").json(path)
    if fmt == "csv":
        return (reader.option("header", "true").option("escape", '"')
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    raise ValueError(f"unsupported landed format: {fmt}")


def only_snapshots(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``snapshot_id`` is in ``labels``.

    A few labels become a filter of the scan, which opens no other snapshot's files. Of
    many, the range, two scalars, skips partitions and row groups that a join could not."""
    named = [r[0] for r in labels.select("snapshot_id").distinct().limit(NAMED_SNAPSHOTS + 1).collect()]
    if len(named) <= NAMED_SNAPSHOTS:
        return df.where(F.col("snapshot_id").isin(named))
    low, high = labels.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
    return (df.where(F.col("snapshot_id").between(F.lit(low), F.lit(high)))
            .join(labels.select("snapshot_id").distinct(), on="snapshot_id", how="left_semi"))


@dataclass
class Conformed:
    """Rows that fit the declared schema, and the quarantine of those that do not."""

    rows: DataFrame
    quarantine: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> Conformed:
    """Bind ``df`` to ``schema`` by column name.

    A declared column missing from the input is null. A value that is present
    but does not survive the cast to its declared type (text that is no number,
    a fraction in a column of whole numbers) sends the whole record to the
    quarantine, which keeps all values as text and names the failed columns.
    """
    present = {c.lower(): c for c in df.columns}
    typed, texts, failures = [], [], []
    for field in schema.fields:
        src = present.get(field.name.lower())
        raw = F.col(f"`{src}`") if src else F.lit(None)
        typed.append(raw.try_cast(field.dataType).alias(field.name))
        texts.append(raw.cast("string").alias(field.name))
        if src:
            kind = df.schema[src].dataType
            back = raw.try_cast(field.dataType)
            if isinstance(kind, T.NumericType) and isinstance(field.dataType, T.NumericType):
                lost = ~back.cast(kind).eqNullSafe(raw)
            else:
                lost = raw.isNotNull() & back.isNull()
            failures.append(F.when(lost, F.lit(field.name)))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    reason = F.concat(F.lit("type_mismatch:"), F.array_join(failed, ","))
    return Conformed(df.where(F.size(failed) == 0).select(*typed),
                     df.where(F.size(failed) > 0).select(*texts, reason.alias("reason")))


def scan_positions(spark: SparkSession, path: str, fmt: str = "parquet") -> Conformed:
    """Landed position reports with the declared sixteen-column schema, values unchanged."""
    return conform(_read_landed(spark, path, fmt), REPORT_SCHEMA)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Landed position reports bound to the declared schema by name.

    The Parquet reader binds by name and pushes filters and column pruning into
    the scan. Use ``scan_positions`` where a type quarantine is wanted."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_details(spark: SparkSession, path: str) -> DataFrame:
    """Landed flight details with the declared schema; a field absent from a
    landed file reads as null."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(path)


def scan_details(spark: SparkSession, path: str) -> DataFrame:
    """Flight details with the feed's missing marker turned into null in the
    two detail fields; everything else as landed."""
    return read_details(spark, path).withColumns({
        "aircraft_model": marker_to_null("aircraft_model", MISSING_MARKER),
        "aircraft_country_id": marker_to_null("aircraft_country_id", MISSING_MARKER),
    })


def read_airline_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The airline lookup as landed (``lookup_seq`` keeps file order)."""
    return spark.read.schema(AIRLINE_LOOKUP_SCHEMA).parquet(path)


def scan_airline_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The airline lookup with empty fields as null; ``NA`` stays a code."""
    df = read_airline_lookup(spark, path)
    return df.withColumns({c: empty_to_null(c) for c in ("iata_code", "icao_code", "name", "alias")})


def read_airport_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The airport lookup as landed (``lookup_seq`` keeps file order)."""
    return spark.read.schema(AIRPORT_LOOKUP_SCHEMA).parquet(path)


def scan_airport_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The airport lookup with empty strings and NaN coordinates as null."""
    df = read_airport_lookup(spark, path)
    strings = ("iata", "icao", "airport", "region_name", "country_code")
    return df.withColumns({
        **{c: empty_to_null(c) for c in strings},
        **{c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("latitude", "longitude")},
    })


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Named map boxes."""
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def csv_path(data_dir: str, name: str) -> str:
    """Location of a lookup that is kept as CSV."""
    return f"{data_dir.rstrip('/')}/{name}.csv"


def _lookup(spark: SparkSession, data_dir: str, name: str, from_parquet, from_csv) -> DataFrame:
    """A lookup of an input folder: its Parquet table or, if there is none, its CSV file."""
    try:
        return from_parquet(spark, table_path(data_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return from_csv(spark, csv_path(data_dir, name))


@dataclass
class Inputs:
    """The landed tables of one input folder, as lazy DataFrames.

    Every job reads its lookups from here, as Parquet or as CSV files."""

    reports: DataFrame
    details: DataFrame
    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Inputs:
        return cls(
            reports=read_positions(spark, table_path(data_dir, "position_reports")),
            details=read_details(spark, table_path(data_dir, "flight_details")),
            airlines=_lookup(spark, data_dir, "airline_codes", read_airline_lookup, scan_airline_lookup_csv),
            airports=_lookup(spark, data_dir, "airport_codes", read_airport_lookup, scan_airport_lookup_csv),
        )


def _lookup_from_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup kept as CSV with a header: columns bound by header name in any order,
    values cast to the declared types, empty fields and NaN as null, ``NA`` kept as text.

    ``lookup_seq`` is the record's position, from 1 on; several files follow each other by
    name. Lookups are small, so one task numbers them. Quoted line breaks do not count as
    ends of records.
    """
    raw = (spark.read.option("header", "true").option("escape", '"')
           .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "\u0001")
           .csv(path))
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        if field.name == "lookup_seq":
            continue
        src = present.get(field.name)
        value = (F.lit(None) if src is None else empty_to_null(F.col(f"`{src}`"))).try_cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            value = F.nanvl(value, F.lit(None).cast("double"))
        cols.append(value.alias(field.name))
    placed = raw.select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"),
                        *cols)
    position = F.row_number().over(Window.orderBy("_file", "_at")).cast("long")
    return placed.withColumn("lookup_seq", position).select(*schema.fieldNames())


def scan_airline_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airline lookup from a CSV file (``iata_code, icao_code, name, alias``)."""
    return _lookup_from_csv(spark, path, AIRLINE_LOOKUP_SCHEMA)


def scan_airport_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport lookup from a CSV file with the seven attribute columns."""
    return _lookup_from_csv(spark, path, AIRPORT_LOOKUP_SCHEMA)


def import_lookups(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Both lookups in one table, by record: the columns that they share under one name,
    the others null where a lookup has none."""
    def shaped(df: DataFrame, table: str, names: dict[str, str]) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "lookup_seq",
                         *[F.col(c).alias(names.get(c, c)) for c in df.columns if c != "lookup_seq"])

    both = shaped(airlines, "airline_codes", {"iata_code": "code", "icao_code": "icao"}).unionByName(
        shaped(airports, "airport_codes", {"iata": "code", "airport": "name"}), allowMissingColumns=True)
    return both.select("table_name", "lookup_seq", "code", "icao", "name", "alias", "latitude", "longitude",
                       "region_name", "country_code")
