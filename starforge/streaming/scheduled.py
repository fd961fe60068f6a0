"""The half-hourly job: publish what each run gained, until stopped.

A run is due at every half hour, in UTC. It covers the reports and flight details that
landed since the run before and publishes anew each snapshot that they name, from
everything landed by then. Details often land after their reports, so a snapshot can gain
in several runs.

Reports and details are two file streams in one query. A batch notes which snapshots gain
in which run; runs that are due and not in the log of runs are then made, and logged last.
A stop at any point therefore neither loses nor repeats a run. When many runs are due, as
after a pause, their figures come from one pass over the snapshots concerned, and each
snapshot is published once, as its last run leaves it. If a file shows up after its run was
made, that run and later ones of the same snapshot are made again and replace their entries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.etl import publish_labels
from starforge.plans.star import clean_rows, enrich_details
from starforge.schemas import DETAIL_SCHEMA, FLEET_TYPES, REPORT_SCHEMA
from starforge.session import materialize
from starforge.sources.tables import Inputs, only_snapshots

MINUTES = 30
GAIN_SCHEMA = "run_at timestamp, snapshot_id string, batch long"
LOG_SCHEMA = ("run_at timestamp, snapshot_id string, flights long, with_model long, batch long, "
              "pass long")


def due_after(landed_at: Column, minutes: int = MINUTES) -> Column:
    """The first run at or after a time; runs are at multiples of ``minutes`` since 1970."""
    micros = F.unix_micros(landed_at)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(minutes * 60_000_000)))


def landing_stream(spark: SparkSession, reports: str, details: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """``landed_at, snapshot_id`` of each report and detail, as their files land."""
    def stream(source: str, schema, landed_at: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(source).select(F.col(landed_at).alias("landed_at"), "snapshot_id")

    return stream(reports, REPORT_SCHEMA, "received_at").unionByName(
        stream(details, DETAIL_SCHEMA, "fetched_at"))


class ScheduledRuns:
    """Runs over the tables that ``load`` returns, published under ``out_root``.

    ``load`` is called anew for each batch, so details and lookups are as they are then.
    The log of runs and the gains noted so far are below ``root``.
    """

    def __init__(self, spark: SparkSession, load: Callable[[], Inputs], root: str, out_root: str,
                 fleet: Sequence[str] = FLEET_TYPES, minutes: int = MINUTES) -> None:
        self.spark, self.load, self.root, self.out_root = spark, load, root, out_root
        self.fleet, self.minutes = fleet, minutes

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """``run_at, snapshot_id, flights, with_model`` of each snapshot in each run made."""
        last = F.max_by(F.struct("flights", "with_model"), "pass").alias("last")
        # Runs before a snapshot's first report have an entry without figures.
        return (self._entries().groupBy("run_at", "snapshot_id").agg(last).where("last.flights is not null")
                .select("run_at", "snapshot_id", "last.*"))

    def _entries(self) -> DataFrame:
        return self._read("runs", LOG_SCHEMA)

    def note(self, landed: DataFrame, batch: int) -> None:
        """Keep which snapshots gain in which run; a batch that is run again replaces its notes."""
        gains = landed.select(due_after(F.col("landed_at"), self.minutes).alias("run_at"),
                              "snapshot_id", F.lit(batch).cast("long").alias("batch")).distinct()
        (gains.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.root}/gains"))

    def make_due(self, now: dt.datetime | None = None) -> None:
        """Make the noted runs that are due by ``now`` (default: the present time)."""
        now = now or dt.datetime.now(dt.UTC)
        noted = (self._read("gains", GAIN_SCHEMA).where(F.col("run_at") <= F.lit(now))
                 .groupBy("run_at", "snapshot_id").agg(F.max("batch").alias("batch")))
        fresh = noted.join(self._entries(), ["run_at", "snapshot_id", "batch"], "left_anti")
        since = fresh.groupBy("snapshot_id").agg(F.min("run_at").alias("since"))
        runs = materialize(noted.join(since, "snapshot_id").where("run_at >= since").drop("since"),
                           "due-runs")
        last = runs.agg(F.max("run_at")).first()[0]
        if last is None:
            return
        inputs = self.load()
        # Rows that landed later belong to runs that are not due.
        landed = Inputs(
            only_snapshots(inputs.reports, runs).where(F.col("received_at") <= F.lit(last)),
            only_snapshots(inputs.details, runs).where(F.col("fetched_at") <= F.lit(last)),
            inputs.airlines, inputs.airports)
        figures = materialize(self.figures(landed, runs), "run-figures")
        labels = figures.select("snapshot_id", F.lit(None).cast("string").alias("fingerprint"))
        publish_labels(self.spark, landed, labels, self.out_root, self.fleet, restrict=False)
        number = (self._entries().agg(F.max("pass")).first()[0] or 0) + 1
        (runs.join(figures, ["run_at", "snapshot_id"], "left").withColumn("pass", F.lit(number).cast("long"))
         .write.mode("append").parquet(f"{self.root}/runs"))

    def figures(self, landed: Inputs, runs: DataFrame) -> DataFrame:
        """What each run publishes of its snapshots, from the rows that had landed by then.

        Runs before a snapshot's first report publish nothing of it.
        """
        def versions(rows: DataFrame, landed_at: str) -> DataFrame:
            """The rows of a snapshot once for each of its runs that knows them."""
            version = F.struct("run_at", "snapshot_id")
            return (rows.join(runs.drop("batch"), "snapshot_id").where(F.col(landed_at) <= F.col("run_at"))
                    .withColumn("snapshot_id", version).drop("run_at"))

        reports = versions(landed.reports, "received_at")
        clean = enrich_details(clean_rows(reports, self.fleet), versions(landed.details, "fetched_at"))
        counts = clean.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("flights"), F.count("aircraft_model").alias("with_model"))
        return (reports.select("snapshot_id").distinct().join(counts, "snapshot_id", "left")
                .select("snapshot_id.run_at", "snapshot_id.snapshot_id",
                        F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
                        F.coalesce("with_model", F.lit(0)).cast("long").alias("with_model")))

    def start(self, reports: str, details: str, available_now: bool = False,
              max_files_per_trigger: int | None = None):
        """Start the job on two folders of landed files and return the running query.

        It makes runs at every half hour until it is stopped; with ``available_now`` it ends
        when all landed files are read.
        """
        def on_batch(landed: DataFrame, batch: int) -> None:
            self.note(landed, batch)
            self.make_due()

        writer = (landing_stream(self.spark, reports, details, max_files_per_trigger).writeStream
                  .foreachBatch(on_batch).option("checkpointLocation", f"{self.root}/_checkpoint"))
        if available_now:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.minutes} minutes").start()


def scheduled_runs(spark: SparkSession, reports: str, details: str, load: Callable[[], Inputs],
                   root: str, out_root: str, fleet: Sequence[str] = FLEET_TYPES,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Make all runs that are due over the files landed so far, and return the log of runs."""
    job = ScheduledRuns(spark, load, root, out_root, fleet)
    job.start(reports, details, True, max_files_per_trigger).awaitTermination()
    job.make_due()  # what landed before a run that was not due when the last batch came
    return job.log()
