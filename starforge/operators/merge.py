"""Tables that accumulate over snapshots, merged batch by batch.

A ``SnapshotPoints`` table keeps what each snapshot says, its points, in a folder of its
own, so a merge writes the folders of new or changed snapshots and nothing else. A summary
with one row per key can stand beside them. A merge adds the points of new snapshots to
it; only when a snapshot changes after it was merged, as late reports cause, is the
summary built again from all points, because counts cannot be taken back.

The summary and the log of merged snapshots are committed together and last. The log holds
a fingerprint of each snapshot's points: merging the same snapshots once, twice, one by one
or all together gives the same table, and so does a merge after one that was interrupted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.versions import VersionedTable
from starforge.session import materialize

LOG_FIELDS = [T.StructField("_label", T.StringType()), T.StructField("_fingerprint", T.StringType())]
#: Marks a snapshot's point rows; a snapshot without points keeps one row without the mark.
POINT = T.StructField("_point", T.BooleanType())


@dataclass
class SnapshotPoints:
    """Points with schema ``schema`` (``snapshot_id`` included) and their summary, at ``path``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    summary_schema: T.StructType = field(default_factory=T.StructType)
    stored: VersionedTable = field(init=False)

    def __post_init__(self) -> None:
        self.stored = VersionedTable(self.spark, f"{self.path}/summary",
                                     T.StructType([*self.summary_schema.fields, *LOG_FIELDS]))

    def points(self) -> DataFrame:
        """What all merged snapshots say."""
        try:
            rows = self.spark.read.schema(T.StructType([*self.schema.fields, POINT])).parquet(
                f"{self.path}/points")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        return rows.where("_point").select(*self.schema.fieldNames())

    def summary(self) -> DataFrame:
        """One row per key (empty before the first merge)."""
        return self.stored.read().where("_label is null").select(*self.summary_schema.fieldNames())

    def log(self) -> DataFrame:
        """``snapshot_id, fingerprint`` of each merged snapshot."""
        return self.stored.read().where("_label is not null").select(
            F.col("_label").alias("snapshot_id"), F.col("_fingerprint").alias("fingerprint"))

    def merge(self, points: DataFrame, labels: DataFrame | None = None,
              summarize: Callable[[DataFrame], DataFrame] | None = None,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Merge whole snapshots: ``points`` holds all that each of them has to say.

        ``labels`` may name snapshots that can have no points, as ``snapshot_id``.
        ``summarize`` makes a summary from points, ``combine`` one from two.
        """
        fresh = materialize(points.select(*self.schema.fieldNames()), "points")
        content = F.concat_ws(":", F.count(F.lit(1)), F.sum(
            F.xxhash64(*self.schema.fieldNames()).cast("decimal(38,0)")))
        prints = fresh.groupBy("snapshot_id").agg(content.alias("fingerprint"))
        if labels is not None:
            prints = labels.select("snapshot_id").distinct().join(prints, "snapshot_id", "left")
        log = materialize(self.log(), "log")
        pending = materialize(prints.fillna("0:", ["fingerprint"])
                              .join(log, ["snapshot_id", "fingerprint"], "left_anti"), "pending")
        if pending.isEmpty():
            return
        changed = fresh.join(pending, "snapshot_id", "left_semi").withColumn("_point", F.lit(True))
        empty = pending.where("fingerprint = '0:'").select("snapshot_id", F.lit(False).alias("_point"))
        (changed.unionByName(empty, allowMissingColumns=True).repartition("snapshot_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_id").parquet(f"{self.path}/points"))

        noted = log.join(pending, "snapshot_id", "left_anti").unionByName(pending)
        rows = self.summary()
        if summarize is not None:
            if log.join(pending, "snapshot_id", "left_semi").isEmpty():
                rows = combine(rows, summarize(changed.select(*self.schema.fieldNames())))
            else:  # without points that an interrupted merge left behind
                rows = summarize(self.points().join(noted, "snapshot_id", "left_semi"))
        entries = noted.select(F.col("snapshot_id").alias("_label"), F.col("fingerprint").alias("_fingerprint"))
        self.stored.commit(self.stored.write(
            entries.unionByName(rows.select(*self.summary_schema.fieldNames()), allowMissingColumns=True)))


def combine_summaries(current: DataFrame, update: DataFrame, key: Sequence[str],
                      mins: Sequence[str] = (), maxs: Sequence[str] = (),
                      sums: Sequence[str] = (),
                      latest: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Full outer merge of two one-row-per-key summaries.

    ``mins``/``maxs``/``sums`` combine column-wise; ``latest`` maps an order
    column to the columns taken from the side whose order value is larger (a
    null order value loses), and the order column itself becomes the larger.
    """
    a, b = current.alias("a"), update.alias("b")
    joined = a.join(b, on=list(key), how="full")

    def pick(c: str) -> tuple[Column, Column]:
        return F.col(f"a.{c}"), F.col(f"b.{c}")

    out: dict[str, Column] = {}
    for c in mins:
        x, y = pick(c)
        out[c] = F.least(x, y)
    for c in maxs:
        x, y = pick(c)
        out[c] = F.greatest(x, y)
    for c in sums:
        x, y = pick(c)
        out[c] = F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
    for order, cols in (latest or {}).items():
        x, y = pick(order)
        take_b = y.isNotNull() & (x.isNull() | (y > x))
        out[order] = F.when(take_b, y).otherwise(x)
        for c in cols:
            cx, cy = pick(c)
            out[c] = F.when(take_b, cy).otherwise(cx)
    return joined.select(*key, *[v.alias(k) for k, v in out.items()])
