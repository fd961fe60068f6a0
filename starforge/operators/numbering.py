"""Gap-free surrogate keys at scale.

A plain ``row_number()`` over a whole group moves the group into one task.
That is fine for groups bounded by a code space (airlines or airports of one
snapshot), but not for groups that grow with the data, such as the flights of
a snapshot. ``sequential_ids`` splits every group into buckets of consecutive
order values, counts the buckets, turns the counts into running offsets, and
numbers rows within their bucket. Every step is parallel across buckets and the
result equals the global numbering 0..n-1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 1 << 20


def sequential_ids(df: DataFrame, group: Sequence[str], order_col: str, id_col: str = "id",
                   bucket_size: int = DEFAULT_BUCKET_SIZE,
                   counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` numbering every group's rows 0..n-1 by ``order_col``.

    ``order_col`` is a long that is unique within a group; a bucket then holds
    at most ``bucket_size`` rows, whatever the size of the group. The offsets
    table has one row per non-empty bucket, so it stays small relative to the
    data and AQE broadcasts it when its measured size allows.

    ``counts_from`` may name a frame with the same (group, order) rows that is
    cheaper to compute, for example ``df`` before a row-preserving left join;
    the bucket counts are then taken from it.
    """
    group = list(group)
    # Integer division is monotonic in the order value, so buckets hold
    # consecutive ranges of it.
    bucket = F.expr(f"`{order_col}` div {int(bucket_size)}")
    with_bucket = df.withColumn("_bucket", bucket)
    source = with_bucket if counts_from is None else counts_from.withColumn("_bucket", bucket)
    counts = source.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    return (with_bucket.join(offsets, on=[*group, "_bucket"], how="inner")
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def small_group_ids(df: DataFrame, group: Sequence[str], order: Sequence[str], id_col: str = "id"
                    ) -> DataFrame:
    """Number rows 0..n-1 per group with one window, for groups whose size is
    bounded by a code space rather than by the data volume."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(id_col, (F.row_number().over(w) - 1).cast("long"))
