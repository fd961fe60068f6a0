"""Streaming form of the scheduled run: publish every snapshot as its report
files arrive.

Every micro-batch lands its new reports, then rebuilds and republishes the
star schema of each snapshot the batch touched from all landed reports of
that snapshot, so a snapshot arriving over several batches, or hours after
later snapshots, ends up published whole. Details and lookups are read as
tables. Publishing replaces the snapshot's folders and rewrites its
completion marker last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.etl import publish_labels
from starforge.schemas import FLEET_TYPES
from starforge.sources.publish import SnapshotPublisher
from starforge.sources.tables import Inputs
from starforge.streaming.landing import land_new_reports, landed_reports
from starforge.streaming.reports import run_stream


def stream_snapshots(spark: SparkSession, source: str, lookups: Inputs, root: str,
                     out_root: str, fleet: Sequence[str] = FLEET_TYPES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every landed file and return the published row
    counts (``snapshot_id, table_name, row_count``) of the landed snapshots.

    ``lookups`` supplies details and both lookups; its ``reports`` are not
    used, the stream supplies them.
    """
    table = f"{root}/reports"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = land_new_reports(df, batch_id, table)
        # The checkpoint knows what is done, so no fingerprint is needed.
        touched = new.select("snapshot_id", F.lit(None).cast("string").alias("fingerprint")).distinct()
        inputs = Inputs(reports=landed_reports(spark, table), details=lookups.details,
                        airlines=lookups.airlines, airports=lookups.airports)
        publish_labels(spark, inputs, touched, out_root, fleet)

    run_stream(spark, source, f"{root}/_checkpoint", on_batch, max_files_per_trigger)
    labels = landed_reports(spark, table).select("snapshot_id").distinct()
    return SnapshotPublisher(spark, out_root).completed().join(labels, on="snapshot_id",
                                                               how="left_semi")
