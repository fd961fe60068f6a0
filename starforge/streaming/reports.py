"""Structured Streaming jobs over landed report files.

Each job is a file stream with a checkpoint and a ``foreachBatch`` sink.
Every batch first lands its new reports (``landing.land_new_reports``) and
then refreshes the job's output from what changed:

- outputs keyed by snapshot are recomputed for the snapshots the batch
  touched, from the landed table, and replace what earlier batches stored;
- additive outputs store the batch's own contribution in a partition named by
  the batch id, so a re-run batch replaces its contribution.

A restart resumes from the checkpoint; since every write is keyed by the
batch id or by the snapshots touched, a batch run twice leaves one copy.
No report is dropped for lateness: there is no watermark, and a snapshot that
lands hours late is recomputed like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.versions import VersionedTable
from starforge.plans.star import clean_rows
from starforge.schemas import FLEET_TYPES, MISSING_MARKER
from starforge.sources.tables import only_snapshots
from starforge.streaming.landing import (
    BATCH_COL,
    land_new_reports,
    landed_reports,
    report_stream,
)


def run_stream(spark: SparkSession, source: str, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None],
               max_files_per_trigger: int | None = None, available_now: bool = True,
               processing_time: str | None = None):
    """Start a report stream into ``on_batch``. With ``available_now`` the
    call returns once every landed file is processed; otherwise the running
    query is returned (triggered every ``processing_time``)."""
    writer = (report_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "30 minutes").start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# ------------------------------------------------------------------ dedup ---

def stream_dedup_reports(spark: SparkSession, source: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every report once; repeats in later batches or after a restart
    are dropped. Returns the landed reports."""
    table = f"{root}/reports"
    run_stream(spark, source, f"{root}/_checkpoint",
               lambda df, bid: land_new_reports(df, bid, table), max_files_per_trigger)
    return landed_reports(spark, table)


# --------------------------------------------------------- flight counts ---

FLIGHT_COUNT_SCHEMA = "snapshot_id string, aircraft_code string, flights long, _batch long"


def stream_flight_counts(spark: SparkSession, source: str, root: str,
                         fleet: Sequence[str] = FLEET_TYPES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct fleet flights per snapshot and type, refreshed for every
    snapshot a batch touches. Each batch stores its counts under its batch id;
    those of a snapshot's last batch are the result."""
    table, counts = f"{root}/reports", f"{root}/flight_counts"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = land_new_reports(df, batch_id, table)
        touched = new.select("snapshot_id").distinct()
        rows = only_snapshots(landed_reports(spark, table), touched)
        fresh = (rows.where(F.col("aircraft_code").isin(list(fleet)))
                 .groupBy("snapshot_id", "aircraft_code")
                 .agg(F.count_distinct("flight_id").alias("flights")))
        fresh.write.mode("overwrite").parquet(f"{counts}/{BATCH_COL}={batch_id}")

    run_stream(spark, source, f"{root}/_checkpoint", on_batch, max_files_per_trigger)
    last = F.max(BATCH_COL).over(Window.partitionBy("snapshot_id"))
    return (_read_or_empty(spark, counts, FLIGHT_COUNT_SCHEMA).withColumn("_last", last)
            .where(F.col(BATCH_COL) == F.col("_last")).select("snapshot_id", "aircraft_code", "flights"))


# ------------------------------------------------- hourly airline counts ---

HOURLY_SCHEMA = "window_start timestamp, airline_iata string, reports long, _batch long"


def stream_hourly_airline_reports(spark: SparkSession, source: str, root: str,
                                  fleet: Sequence[str] = FLEET_TYPES,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time hourly report counts per airline. Every batch stores the
    counts of the reports it newly landed under its batch id; the result sums
    the contributions, so late reports are always counted."""
    table, parts = f"{root}/reports", f"{root}/hourly_contributions"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = land_new_reports(df, batch_id, table)
        contrib = (new.where(F.col("aircraft_code").isin(list(fleet)) & F.col("time").isNotNull()
                             & F.col("airline_iata").isNotNull()
                             & (F.col("airline_iata") != MISSING_MARKER))
                   .withColumn("window_start",
                               F.timestamp_seconds(F.col("time") - F.pmod("time", F.lit(3600))))
                   .groupBy("window_start", "airline_iata")
                   .agg(F.count(F.lit(1)).alias("reports"))
                   .withColumn(BATCH_COL, F.lit(batch_id).cast("long")))
        _replace_partitions(contrib, parts, [BATCH_COL])

    run_stream(spark, source, f"{root}/_checkpoint", on_batch, max_files_per_trigger)
    return (_read_or_empty(spark, parts, HOURLY_SCHEMA)
            .groupBy("window_start", "airline_iata").agg(F.sum("reports").alias("reports")))


# ------------------------------------------------------ latest positions ---

LATEST_SCHEMA = ("aircraft_registration string, snapshot_id string, flight_id string, "
                 "latitude double, longitude double, altitude int, onground int, time long, "
                 "ingest_seq long")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per aircraft the row with the largest time (null times lowest), then
    the later snapshot, then the higher ingest_seq."""
    order = F.struct(F.col("time").isNotNull().alias("has_time"),
                     F.coalesce("time", F.lit(0)).alias("t"), F.col("snapshot_id").alias("s"),
                     F.col("ingest_seq").alias("q"))
    payload = F.struct(*[c.split()[0] for c in LATEST_SCHEMA.split(", ")])
    return rows.groupBy("aircraft_registration").agg(F.max_by(payload, order).alias("_p")) \
        .select("_p.*")


def stream_latest_positions(spark: SparkSession, source: str, root: str,
                            fleet: Sequence[str] = FLEET_TYPES,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """A live table of every aircraft's last known position, upserted per
    batch: the clean rows of the snapshots a batch touched compete with the
    stored row of their aircraft, so an older snapshot landing late never
    replaces a newer position."""
    table = f"{root}/reports"
    latest = VersionedTable(spark, f"{root}/latest_positions", LATEST_SCHEMA)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = land_new_reports(df, batch_id, table)
        touched = new.select("snapshot_id").distinct()
        rows = only_snapshots(landed_reports(spark, table), touched)
        candidates = clean_rows(rows, fleet).select(*[c.split()[0] for c in
                                                        LATEST_SCHEMA.split(", ")])
        # Of an earlier batch: a batch that is run again starts from the same table.
        current = latest.read(below=batch_id)
        # A stored row from a touched snapshot that is no longer that flight's
        # clean first report was displaced by an earlier report landing late;
        # its aircraft is then recomputed from every landed report.
        stale = (current.join(touched, on="snapshot_id", how="left_semi")
                 .join(candidates, on=["snapshot_id", "flight_id", "ingest_seq"],
                       how="left_anti"))
        if stale.isEmpty():
            merged = latest_rows(current.unionByName(candidates))
        else:
            redo = stale.select("aircraft_registration").distinct()
            again = (clean_rows(landed_reports(spark, table), fleet)
                     .join(redo, on="aircraft_registration", how="left_semi")
                     .select(*candidates.columns))
            kept = current.join(redo, on="aircraft_registration", how="left_anti")
            merged = latest_rows(kept.unionByName(candidates).unionByName(again))
        latest.commit(latest.write(merged), batch_id)

    run_stream(spark, source, f"{root}/_checkpoint", on_batch, max_files_per_trigger)
    return latest.read().drop("ingest_seq")
