"""Row-level operators: filters, missing-value handling, ordered dedup and caps.

Spark has no row order, so every operator that keeps "the first" row takes an
explicit order column (a landing sequence number) instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import empty_to_null, marker_to_null


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly. Written as an
    ``IN`` list so the predicate is pushed into the Parquet scan."""
    return df.where(F.col(column).isin(list(values)))


def nullify_marker(df: DataFrame, columns: Sequence[str], marker: str) -> DataFrame:
    """Replace a whole-cell ``marker`` by null in the given string columns."""
    return df.withColumns({c: marker_to_null(c, marker) for c in columns if c in df.columns})


def nullify_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace exactly-empty strings by null in the given columns."""
    return df.withColumns({c: empty_to_null(c) for c in columns})


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole first row of every key group by ``order``.

    Written as ``row_number() == 1``, which Spark plans as a window group limit
    that keeps only the first row of every key inside each map task before the
    shuffle, so a key holding a large share of the rows never moves more than
    one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int,
                      rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_value_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                        value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the smallest ``order_col`` and that
    smallest value, as a plain aggregate (partial aggregation map-side)."""
    packed = F.min(F.struct(F.col(order_col).alias("_o"),
                            *[F.col(c).alias(c) for c in value_cols]))
    out = df.groupBy(*keys).agg(packed.alias("_first"))
    return out.select(*keys, F.col("_first._o").alias(order_col),
                      *[F.col(f"_first.{c}").alias(c) for c in value_cols])
