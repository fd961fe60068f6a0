"""Tables that accumulate across snapshots: the aircraft registry, the
versioned aircraft history and the airlines-seen table.

Each snapshot contributes one representative row per registration (its clean
flight with the lowest ``ingest_seq``). These rows are kept per snapshot and
merged with idempotent merges (``operators.merge``), so a scheduled run merges
only its own snapshot while a backfill merges many, and reports that land after
their snapshot was merged replace what it had contributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.merge import SnapshotPoints, combine_summaries
from starforge.operators.rows import first_per_key

REGISTRY_SCHEMA = T.StructType([
    T.StructField("aircraft_registration", T.StringType()),
    T.StructField("first_seen", T.StringType()),
    T.StructField("last_seen", T.StringType()),
    T.StructField("snapshots", T.LongType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("aircraft_model", T.StringType()),
    T.StructField("model_seen", T.StringType()),
])

AIRLINES_SEEN_SCHEMA = T.StructType([
    T.StructField("airline_iata", T.StringType()),
    T.StructField("first_seen", T.StringType()),
    T.StructField("last_seen", T.StringType()),
    T.StructField("snapshots", T.LongType()),
])


REPRESENTATIVE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("snapshot_id", "aircraft_registration", "airline_iata", "aircraft_code", "aircraft_model")])

SEEN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("snapshot_id", "airline_iata")])


def representatives(clean: DataFrame) -> DataFrame:
    """Per snapshot and registration, the clean flight with the lowest ingest_seq."""
    return first_per_key(clean, ["snapshot_id", "aircraft_registration"], ["ingest_seq"]).select(
        "snapshot_id", "aircraft_registration", "airline_iata", "aircraft_code", "aircraft_model")


# --------------------------------------------------------------- registry ---

def summarize_registry(reps: DataFrame) -> DataFrame:
    """One registry row per registration from representative rows."""
    with_model = F.when(F.col("aircraft_model").isNotNull(),
                        F.struct("snapshot_id", "aircraft_model"))
    agg = (reps.groupBy("aircraft_registration")
           .agg(F.min("snapshot_id").alias("first_seen"),
                F.max("snapshot_id").alias("last_seen"),
                F.count_distinct("snapshot_id").alias("snapshots"),
                F.max_by(F.struct("airline_iata", "aircraft_code"), "snapshot_id").alias("_last"),
                F.max(with_model).alias("_model")))
    return agg.select("aircraft_registration", "first_seen", "last_seen", "snapshots",
                      F.col("_last.airline_iata").alias("airline_iata"),
                      F.col("_last.aircraft_code").alias("aircraft_code"),
                      F.col("_model.aircraft_model").alias("aircraft_model"),
                      F.col("_model.snapshot_id").alias("model_seen"))


def combine_registry(current: DataFrame, update: DataFrame) -> DataFrame:
    return combine_summaries(
        current, update, ["aircraft_registration"], mins=["first_seen"], sums=["snapshots"],
        latest={"last_seen": ["airline_iata", "aircraft_code"],
                "model_seen": ["aircraft_model"]})


def upsert_aircraft_registry(spark: SparkSession, clean: DataFrame, path: str,
                             labels: DataFrame | None = None) -> DataFrame:
    """Merge the clean flights' snapshots into the registry stored at ``path``
    and return it. Snapshots merged before and unchanged since are skipped.
    ``labels`` may name snapshots that can be left without clean flights."""
    table = SnapshotPoints(spark, path, REPRESENTATIVE_SCHEMA, REGISTRY_SCHEMA)
    table.merge(representatives(clean), labels, summarize_registry, combine_registry)
    return table.summary().select("aircraft_registration", "first_seen", "last_seen", "snapshots",
                      "airline_iata", "aircraft_code", "aircraft_model")


# --------------------------------------------------------- airlines seen ---

def summarize_airlines_seen(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("airline_iata").isNotNull()).groupBy("airline_iata")
            .agg(F.min("snapshot_id").alias("first_seen"),
                 F.max("snapshot_id").alias("last_seen"),
                 F.count_distinct("snapshot_id").alias("snapshots")))


def combine_airlines_seen(current: DataFrame, update: DataFrame) -> DataFrame:
    return combine_summaries(current, update, ["airline_iata"], mins=["first_seen"],
                             maxs=["last_seen"], sums=["snapshots"])


def merge_airlines_seen(spark: SparkSession, clean: DataFrame, airline_names: DataFrame,
                        path: str, labels: DataFrame | None = None) -> DataFrame:
    """Upsert when each airline was first and last seen into the table at
    ``path``; names come from the airline lookup."""
    table = SnapshotPoints(spark, path, SEEN_SCHEMA, AIRLINES_SEEN_SCHEMA)
    table.merge(clean.where(F.col("airline_iata").isNotNull()).select(*SEEN_SCHEMA.fieldNames()).distinct(),
                labels, summarize_airlines_seen, combine_airlines_seen)
    seen = table.summary()
    names = airline_names.select(F.col("iata_code").alias("airline_iata"), "airline_name")
    return (seen.join(names, on="airline_iata", how="left")
            .select("airline_iata", "airline_name", "first_seen", "last_seen", "snapshots"))


# -------------------------------------------------------------- versions ---

HISTORY_SCHEMA = T.StructType([
    T.StructField("aircraft_registration", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
])

HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.fieldNames())


def _versions(points: DataFrame) -> DataFrame:
    """Versions from time-ordered points ``(registration, label, airline,
    code)``: a version starts at the first point and wherever (airline, code)
    differs from the previous point, nulls equal to nulls."""
    by_reg = Window.partitionBy("aircraft_registration").orderBy("label")
    prev = F.struct(F.lag("airline_iata").over(by_reg).alias("a"),
                    F.lag("aircraft_code").over(by_reg).alias("c"))
    cur = F.struct(F.col("airline_iata").alias("a"), F.col("aircraft_code").alias("c"))
    starts = (points.withColumn("_first", F.row_number().over(by_reg) == 1)
              .withColumn("_changed", ~cur.eqNullSafe(prev))
              .where(F.col("_first") | F.col("_changed")))
    nxt = Window.partitionBy("aircraft_registration").orderBy("label")
    return (starts.withColumn("valid_to", F.lead("label").over(nxt))
            .select("aircraft_registration", F.col("label").alias("valid_from"), "valid_to",
                    "airline_iata", "aircraft_code",
                    F.col("valid_to").isNull().alias("is_current")))


def aircraft_history(reps: DataFrame) -> DataFrame:
    """Versioned aircraft history from representative rows of any snapshots."""
    points = reps.select("aircraft_registration", F.col("snapshot_id").alias("label"),
                         "airline_iata", "aircraft_code")
    return _versions(points)


def upsert_aircraft_history(spark: SparkSession, clean: DataFrame, path: str,
                            labels: DataFrame | None = None) -> DataFrame:
    """Merge the clean flights' snapshots into the history stored at ``path`` and
    return its versions. Snapshots can be merged in any order and again after they
    changed: the table keeps one point per aircraft and snapshot, from which the
    versions are derived."""
    table = SnapshotPoints(spark, path, REPRESENTATIVE_SCHEMA)
    table.merge(representatives(clean), labels)
    return aircraft_history(table.points())
