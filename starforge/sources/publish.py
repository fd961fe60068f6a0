"""Publishing star-schema snapshots as CSV with completion markers.

Layout under a root URI (any Hadoop file system)::

    <root>/<table>/snapshot_id=<label>/part-*.csv     one folder per snapshot
    <root>/_completion/snapshot_id=<label>/part-*.csv  the snapshot's marker

Each table is written once for all snapshots of a run, partitioned by
snapshot, in dynamic overwrite mode: a rerun replaces exactly the folders of
the snapshots it publishes and leaves one copy of each file. A snapshot whose
table is empty gets a header-only file, so every published snapshot has all
five tables.

The five tables are not written atomically, so readers trust a snapshot only
when its marker says ``complete``. Before any table is rewritten the markers that
the snapshots being published have so far are replaced by ``publishing`` ones;
dimensions are written before the fact; the ``complete`` markers, carrying the
row count of every table, are written last. They also name the airport codes
that the lookup could not resolve, so that a later lookup row for one of them
leads to the snapshots that need it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schemas import PUBLISH_ORDER, STAR_SCHEMAS
from starforge.sources.csv import READ_OPTIONS, WRITE_OPTIONS, read_csv, write_csv

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("unresolved", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
])

COMPLETE = "complete"
PUBLISHING = "publishing"

# Rows per published file; larger snapshots are split into several files.
ROWS_PER_FILE = 1_000_000

# Column whose value ranges split a large snapshot's rows into files.
SPLIT_COLUMNS = {"flights_fact": "aircraft_id", "aircrafts_dim": "id", "airlines_dim": "id",
                 "airports_dim": "id", "datetimes_dim": "id"}


def by_snapshot(df: DataFrame, split_col: str | None, rows_per_file: int = ROWS_PER_FILE
                ) -> DataFrame:
    """Rows grouped into tasks by snapshot before a partitioned write, so each
    snapshot folder gets one file per ``rows_per_file`` rows instead of one
    file per upstream task; a large snapshot is still spread over tasks.

    The number of tasks is given, as adaptive execution would merge those of a small
    table into one, which then opens the files of all snapshots one after the other."""
    keys = [F.col("snapshot_id")]
    if split_col:
        keys.append(F.floor(F.col(split_col) / F.lit(rows_per_file)))
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


class SnapshotPublisher:
    """Publishes star-schema tables of snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 tables: Sequence[str] = PUBLISH_ORDER) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tuple(tables)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def marker_path(self) -> str:
        return f"{self.root}/_completion"

    def markers(self) -> DataFrame:
        """All markers: ``snapshot_id, table_name, row_count, status,
        fingerprint, unresolved``."""
        try:
            df = self.spark.read.options(**READ_OPTIONS).schema(MARKER_SCHEMA).csv(self.marker_path)
        except AnalysisException:
            df = self.spark.createDataFrame([], MARKER_SCHEMA)
        return df.select("snapshot_id", "table_name", "row_count", "status", "fingerprint", "unresolved")

    def completed(self) -> DataFrame:
        """Row counts of completely published snapshots:
        ``snapshot_id, table_name, row_count``."""
        return (self.markers().where(F.col("status") == COMPLETE)
                .select("snapshot_id", "table_name", "row_count"))

    def completed_labels(self) -> DataFrame:
        """Snapshots whose marker is complete for every table, with the
        ``fingerprint`` of the input they were built from."""
        return (self.markers().where(F.col("status") == COMPLETE)
                .groupBy("snapshot_id", "fingerprint")
                .agg(F.count_distinct("table_name").alias("_n"))
                .where(F.col("_n") == len(self.tables)).select("snapshot_id", "fingerprint"))

    def _write_markers(self, markers: DataFrame) -> None:
        (by_snapshot(markers.select(*MARKER_SCHEMA.fieldNames()), None)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**WRITE_OPTIONS).partitionBy("snapshot_id").csv(self.marker_path))

    def publish(self, tables: Mapping[str, DataFrame], counts: DataFrame) -> None:
        """Publish ``tables`` for the snapshots listed in ``counts``
        (``snapshot_id, table_name, row_count, fingerprint, unresolved``, one
        row per snapshot and table, zero counts included)."""
        counts = counts.cache()
        marked = self.markers().select("snapshot_id").distinct()
        if not marked.isEmpty():
            self._write_markers(counts.join(marked, "snapshot_id", "left_semi").select(
                "snapshot_id", "table_name", F.lit(None).cast("long").alias("row_count"),
                F.lit(PUBLISHING).alias("status"), "fingerprint", "unresolved"))
        for name in self.tables:
            write_csv(by_snapshot(tables[name], SPLIT_COLUMNS.get(name)),
                      self.table_path(name), partition_by="snapshot_id")
        for name, in counts.where("row_count = 0").select("table_name").distinct().collect():
            # A snapshot with an empty table gets a file with nothing but the header, written
            # as one value; with another separator its commas need no quotes.
            columns = [f.name for f in STAR_SCHEMAS[name].fields if f.name != "snapshot_id"]
            empty = counts.where((F.col("row_count") == 0) & (F.col("table_name") == name))
            (by_snapshot(empty.select(F.lit(",".join(columns)).alias("value"), "snapshot_id"), None)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .options(header="false", sep="\u0001").partitionBy("snapshot_id")
             .csv(self.table_path(name)))
        self._write_markers(counts.withColumn("status", F.lit(COMPLETE)))
        counts.unpersist()

    def read_table(self, name: str) -> DataFrame:
        """A published table with ``snapshot_id`` from its folder name."""
        schema = STAR_SCHEMAS[name]
        file_schema = T.StructType([f for f in schema.fields if f.name != "snapshot_id"]
                                   + [T.StructField("snapshot_id", T.StringType())])
        return read_csv(self.spark, self.table_path(name), file_schema).select(*schema.fieldNames())
