"""Whole runs: build the star schema of every pending snapshot and publish it.

``snapshot_etl`` publishes every landed snapshot that has no complete marker for
its present reports and details, so a run that stopped half way resumes by redoing
only its unfinished snapshots, and a second run over the same input changes
nothing. Snapshots whose tables a changed lookup alters are published anew. ``backfill_snapshots`` republishes a chosen range of labels whatever
their markers say and leaves every other snapshot untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.versions import VersionedTable
from starforge.plans.star import (
    StarSchema,
    airline_names,
    airport_attributes,
    airports_dim,
    build_star,
    clean_flights,
    complete_airports,
    shared,
)
from starforge.schemas import FLEET_TYPES, PUBLISH_ORDER, STAR_SCHEMAS, STAR_TABLES
from starforge.session import materialize
from starforge.sources.csv import read_csv, write_csv
from starforge.sources.publish import SnapshotPublisher
from starforge.sources.tables import Inputs, only_snapshots


def table_counts(star: StarSchema, labels: DataFrame,
                 tables: Sequence[str] = PUBLISH_ORDER) -> DataFrame:
    """Rows per snapshot of each table, zero for an empty table, for every
    label in ``labels``. The fact and aircraft tables have one row per clean
    flight, so their counts come from the clean frame."""
    per_table = []
    for name in tables:
        source = star.clean if name in ("flights_fact", "aircrafts_dim") else getattr(star, name)
        per_table.append(source.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("row_count"))
                         .withColumn("table_name", F.lit(name)))
    counts = per_table[0]
    for df in per_table[1:]:
        counts = counts.unionByName(df)
    grid = labels.select("snapshot_id", "fingerprint",
                         F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    return (grid.join(counts, on=["snapshot_id", "table_name"], how="left")
            .join(unresolved_airports(star), on="snapshot_id", how="left")
            .select("snapshot_id", "table_name", "fingerprint", "unresolved",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def unresolved_airports(star: StarSchema) -> DataFrame:
    """``snapshot_id, unresolved``: a JSON list of the airport codes that clean
    flights use and the airport dimension lacks."""
    used = star.clean.select("snapshot_id", F.explode(F.array("origin_airport", "destination_airport"))
                             .alias("airport_iata")).where("airport_iata is not null").distinct()
    return (used.join(star.airports_dim, ["snapshot_id", "airport_iata"], "left_anti")
            .groupBy("snapshot_id")
            .agg(F.to_json(F.sort_array(F.collect_list("airport_iata"))).alias("unresolved")))


def fingerprints(inputs: Inputs) -> DataFrame:
    """``snapshot_id, fingerprint`` of every snapshot with reports: the number of
    its distinct report and detail rows and the sum of their hashes, which
    depends neither on row order nor on repeated deliveries."""
    def hashed(df: DataFrame, reports: bool) -> DataFrame:
        return df.select("snapshot_id", F.lit(reports).alias("report"),
                         F.xxhash64(F.lit(reports), *sorted(df.columns)).alias("hash"))

    rows = hashed(inputs.reports, True).unionByName(hashed(inputs.details, False)).distinct()
    return (rows.groupBy("snapshot_id")
            .agg(F.count_if("report").alias("n"), F.concat_ws(
                ":", F.count(F.lit(1)), F.sum(F.col("hash").cast("decimal(38,0)")))
                .alias("fingerprint"))
            .where("n > 0").select("snapshot_id", "fingerprint"))


def _restrict(inputs: Inputs, labels: DataFrame) -> Inputs:
    return Inputs(
        reports=only_snapshots(inputs.reports, labels),
        details=only_snapshots(inputs.details, labels),
        airlines=inputs.airlines, airports=inputs.airports)


def publish_labels(spark: SparkSession, inputs: Inputs, labels: DataFrame, out_root: str,
                   fleet: Sequence[str] = FLEET_TYPES, restrict: bool = True) -> None:
    """Build and publish the star schema of the snapshots in ``labels``.
    ``labels`` has ``snapshot_id`` and may have the inputs' ``fingerprint``,
    which is null where no later run compares it.
    Without ``restrict`` the labels are known to be every snapshot of the
    inputs, and the inputs are used as they are."""
    labels = materialize(labels.distinct(), "labels")
    if labels.isEmpty():
        return
    inputs = _restrict(inputs, labels) if restrict else inputs
    if "fingerprint" not in labels.columns:
        labels = materialize(labels.join(fingerprints(inputs), "snapshot_id", "left"), "labels")
    star = build_star(inputs, fleet)
    SnapshotPublisher(spark, out_root).publish(star.tables(), table_counts(star, labels))


def snapshot_etl(spark: SparkSession, inputs: Inputs, out_root: str,
                 fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Publish every landed snapshot that is not complete under ``out_root``, or whose
    reports, details or lookup rows changed since, and return ``snapshot_id, table_name,
    row_count`` for all landed snapshots."""
    publisher = SnapshotPublisher(spark, out_root)
    landed = materialize(fingerprints(inputs), "landed")
    first_run = publisher.completed_labels().isEmpty()
    if not first_run:
        republish_lookup_changes(spark, inputs, out_root, fleet)
    pending = landed if first_run else landed.join(
        publisher.completed_labels(), on=["snapshot_id", "fingerprint"], how="left_anti")
    publish_labels(spark, inputs, pending, out_root, fleet, restrict=not first_run)
    remember_lookups(publisher, inputs)
    return publisher.completed().join(landed, on="snapshot_id", how="left_semi")


# ------------------------------------------------------- changed lookups ---

LOOKUP_HASH = "hash string"


def lookup_hash(inputs: Inputs) -> str:
    """One value for the rows of both lookups, in any order."""
    parts = [df.agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(
        F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")))).first()[0]
        for df in (inputs.airlines, inputs.airports)]
    return "/".join(parts)


def _lookups_seen(publisher: SnapshotPublisher) -> VersionedTable:
    return VersionedTable(publisher.spark, f"{publisher.root}/_lookups", LOOKUP_HASH)


def remember_lookups(publisher: SnapshotPublisher, inputs: Inputs) -> None:
    """Note that all published tables follow these lookups."""
    seen, now = _lookups_seen(publisher), lookup_hash(inputs)
    if [r["hash"] for r in seen.read().collect()] != [now]:
        seen.commit(seen.write(publisher.spark.createDataFrame([(now,)], LOOKUP_HASH)))


def snapshots_to_revise(publisher: SnapshotPublisher, inputs: Inputs) -> DataFrame:
    """Complete snapshots whose published dimensions disagree with the lookups.

    Only dimensions and markers are read: an airline with another name, an airport
    with another attribute or without a complete row, and a complete row for a code
    that could not be resolved before.
    """
    names = airline_names(inputs.airlines).select(F.col("iata_code").alias("airline_iata"),
                                                  F.col("airline_name").alias("_name"))
    renamed = (publisher.read_table("airlines_dim").join(names, "airline_iata", "left")
               .where(~F.col("airline_name").eqNullSafe(F.col("_name"))))
    attributes = airport_attributes(complete_airports(inputs.airports))
    columns = attributes.columns
    moved = publisher.read_table("airports_dim").join(attributes, columns, "left_anti")
    unresolved = (publisher.markers().where(F.col("table_name") == "airports_dim")
                  .select("snapshot_id", F.explode(F.from_json("unresolved", "array<string>"))
                          .alias("airport_iata")))
    found = unresolved.join(attributes, "airport_iata", "left_semi")
    labels = renamed.select("snapshot_id").union(moved.select("snapshot_id")).union(
        found.select("snapshot_id")).distinct()
    return labels.join(publisher.completed_labels(), "snapshot_id")


def table_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``snapshot_id, table_name, content``: a value for the rows of each table, in any order."""
    parts = [df.groupBy("snapshot_id").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(
        F.xxhash64(*STAR_TABLES[name]).cast("decimal(38,0)"))).alias("content"))
        .withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def republish_lookup_changes(spark: SparkSession, inputs: Inputs, out_root: str,
                             fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Publish anew the snapshots whose tables a lookup change alters, and no others.

    Returns ``snapshot_id, table_name, row_count`` of each table with other content than
    before. Nothing is read beyond the two lookups if they are those of the last run.
    """
    publisher = SnapshotPublisher(spark, out_root)
    none = spark.createDataFrame([], "snapshot_id string, table_name string, row_count long")
    if [r["hash"] for r in _lookups_seen(publisher).read().collect()] == [lookup_hash(inputs)]:
        return none
    labels = materialize(snapshots_to_revise(publisher, inputs), "to-revise")
    if labels.isEmpty():
        remember_lookups(publisher, inputs)
        return none

    def contents() -> DataFrame:
        return materialize(table_contents({
            name: only_snapshots(publisher.read_table(name), labels) for name in PUBLISH_ORDER}),
            "contents")

    before = contents()
    publish_labels(spark, inputs, labels, out_root, fleet)
    after = contents().withColumnRenamed("content", "now")
    changed = (before.join(after, ["snapshot_id", "table_name"], "full")
               .where(~F.col("content").eqNullSafe(F.col("now"))).select("snapshot_id", "table_name"))
    out = materialize(publisher.completed().join(changed, ["snapshot_id", "table_name"], "left_semi"),
                      "revised")
    remember_lookups(publisher, inputs)
    return out


def backfill_snapshots(spark: SparkSession, inputs: Inputs, out_root: str, from_snapshot: str,
                       to_snapshot: str, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Rebuild and republish the landed snapshots whose labels lie between the
    two labels (both included, compared as text)."""
    in_range = (inputs.reports.select("snapshot_id").distinct()
                .where(F.col("snapshot_id").between(from_snapshot, to_snapshot)))
    publish_labels(spark, inputs, in_range, out_root, fleet)
    return (SnapshotPublisher(spark, out_root).completed()
            .join(in_range, on="snapshot_id", how="left_semi"))


def export_airports_csv(spark: SparkSession, inputs: Inputs, out_path: str,
                        fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Write the airport dimension as CSV, one folder per snapshot, and read
    these snapshots back with the same schema; folders of others stay."""
    clean = shared(clean_flights(inputs.reports, inputs.details, fleet))
    airports = airports_dim(clean, inputs.airports)
    write_csv(airports, out_path, partition_by="snapshot_id")
    schema = STAR_SCHEMAS["airports_dim"]
    file_schema = schema.__class__([f for f in schema.fields if f.name != "snapshot_id"]
                                   + [schema["snapshot_id"]])
    written = clean.select("snapshot_id").distinct()
    return only_snapshots(read_csv(spark, out_path, file_schema), written).select(
        *schema.fieldNames())
