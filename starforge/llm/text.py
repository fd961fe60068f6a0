"""Column expressions over texts that the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import materialize

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = r"[\x20\x09-\x0D]+"
#: Characters outside ASCII letters, digits and non-ASCII characters, in lower-cased text.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (any path Spark can read)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` gives the same on pure ASCII, faster."""
    ascii_only = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Words of a text in order; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def broadcast_within(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` written once, and marked for broadcast if its counted rows are few enough.

    Beyond ``max_rows`` the table comes back unmarked, so that joins with it shuffle.
    """
    table = materialize(df, "side")
    return F.broadcast(table) if table.count() <= max_rows else table
