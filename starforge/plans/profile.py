"""Daily profile of every column of the landed feed.

All columns of a row are unfolded into one row each and counted by value, so one pass over
a table gives the exact number of distinct values of all its columns. Frequent values are
added up before they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import label_day
from starforge.schemas import MISSING_MARKER

KEYS = ("ingest_seq", "snapshot_id")


def as_text(field: T.StructField) -> Column:
    """A value as text that is equal for equal values only; null for null and NaN."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType | T.FloatType):
        # Adding zero makes one value of the two zeros.
        return F.when(~F.isnan(value), (value + F.lit(0.0)).cast("string"))
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")


def profile_table(rows: DataFrame, name: str) -> DataFrame:
    """``table_name, day, column_name, rows, nulls, markers, empties, present,
    distinct_values``; rows with the same ``ingest_seq`` are copies and count once."""
    fields = [f for f in rows.schema.fields if f.name not in KEYS]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in fields])
    of_text = F.col("column_name").isin(texts)
    kind = (F.when(F.col("value").isNull(), "nulls")
            .when(of_text & (F.col("value") == MISSING_MARKER), "markers")
            .when(of_text & (F.col("value") == ""), "empties").otherwise("present"))
    values = (rows.dropDuplicates(["ingest_seq"])
              .select(label_day("snapshot_id").alias("day"), F.explode(cells).alias("cell"))
              .select("day", "cell.*").groupBy("day", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("kind", kind))
    counts = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k)
              for k in ("nulls", "markers", "empties", "present")]
    return values.groupBy(F.lit(name).alias("table_name"), "day", "column_name").agg(
        F.sum("n").alias("rows"), *counts, F.count_if(F.col("kind") == "present").alias("distinct_values"))


def feed_profile(**tables: DataFrame) -> DataFrame:
    """Profiles of several landed tables, given by name."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])
