"""Mix sources to target weights by capped water-filling.

Every source gets a share of a word budget in proportion to its weight, but never more
than a maximum number of epochs over its own words; what a capped source cannot take is
shared out again among the others by weight, until none is above its cap. Documents are
then repeated whole, and a seeded part of each source once more, to meet the target.

Only sizes (one small row per document) are shuffled, never texts. A source that holds
most of the corpus is spread over about the square root of its documents in seeded
buckets: running totals are taken over bucket sums first and inside each bucket second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import read_table, split_words
from starforge.session import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_ratio: float,
                   max_epochs: float) -> DataFrame:
    """Target words per source: ``source, n_docs, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources are ordered by code point, null last,
    and weigh ``weights`` in turn, starting again after the last weight.

    With sources ordered by the fill level at which each is capped, the common level is
    the largest of (budget - caps before) / (weights from here on): it rises while
    sources are capped and falls after the first that is not.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"),
                                         F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = (totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
                .withColumn("cap", F.col("source_size") * float(max_epochs)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    onwards = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(budget_ratio)
    return (weighted.withColumn("level", (budget - before) / onwards)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "n_docs", "source_size",
                    F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_ratio: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, size: Column | None = None,
                row_key: str = "doc_id") -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    ``size`` measures a document (default: its number of white-space separated words).
    Returns ``doc_id, size, source_size, target, taken``, one row per input row, and
    first the column ``row_key`` if that is another one than ``doc_id``.

    ``taken`` is a whole number of repetitions times ``size``, plus, for documents early
    in the source's seeded order, one more; the document at which the source reaches its
    target gives only the missing words. So each source meets its target to the word and
    the same input and seed give the same mix. Null texts have size 0 and null sources
    form a source of their own; repeated rows count as often as they occur; an empty
    table gives an empty result.
    """
    measured = size if size is not None else F.size(split_words(F.col("text")))
    keys = list(dict.fromkeys([row_key, "doc_id"]))
    # Documents without an id are ordered by their texts.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.col("text"))).otherwise(
        F.xxhash64(F.lit(seed), F.col("doc_id")))
    sizes = materialize(docs.select(*keys, "source", measured.cast("long").alias("size"),
                                    key.alias("key")), "sizes")
    targets = materialize(source_targets(sizes, weights, budget_ratio, max_epochs), "targets")

    buckets = F.ceil(F.sqrt(F.col("n_docs"))).cast("long")
    wanted = targets.withColumnRenamed("source", "of_source")
    spread = (sizes.join(wanted, F.col("source").eqNullSafe(F.col("of_source")))
              .drop("of_source").withColumn("bucket", F.pmod(F.col("key"), buckets)))

    sums = spread.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
                          F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy(
        "key", "doc_id", "size", row_key).rowsBetween(Window.unboundedPreceding, -1)
    placed = (spread.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of_source"))
                    & (F.col("bucket") == F.col("of_bucket"))))

    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0,
                   F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    missing = words - F.col("whole") * F.col("source_size") - F.col("offset") - F.col("inner")
    extra = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), missing))
    return placed.withColumn("whole", whole).select(
        *keys, "size", "source_size", "target",
        (F.col("whole") * F.col("size") + extra).alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, row_key: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: ``docs`` with each document as often as ``mix`` takes it.

    ``row_key`` names a column of both without nulls or repeated values. A last repetition
    of fewer words than the document has keeps its first words, joined by single spaces.
    Documents of size 0 are dropped, as they add no words.
    """
    share = mix.where("taken > 0").select(F.col(row_key).alias("_key"), F.col("size").alias("_size"),
                                          F.col("taken").alias("_taken"))
    copies = F.sequence(F.lit(0).cast("long"),
                        F.floor((F.col("_taken") - 1) / F.col("_size")).cast("long"))
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    cut = F.array_join(F.slice(split_words(F.col("text")), F.lit(1), left.cast("int")), " ")
    return (docs.join(share, docs[row_key] == share["_key"])
            .withColumn("_copy", F.explode(copies))
            .withColumn("text", F.when(left >= F.col("_size"), F.col("text")).otherwise(cut))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: weights 3, 1, 2 in turn, 150% of all words, two epochs at most."""
    return mix_sources(read_table(spark, data_dir, "documents"))
