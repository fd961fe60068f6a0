"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A window occurs in a document
only if all of its words do, so one necessary word is enough to look for it: the rarest,
by its count over the whole corpus. Each place of that word in a document gives one place
where the window could start; it must lie inside the document, and the words there must
be exactly those of the window.

The corpus is never shuffled by word. Words are counted and looked up against tables made
from the benchmark, which are broadcast if their counted rows allow it and joined by
shuffle otherwise. Texts move once, to meet their own candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import (
    PUNCTUATION,
    broadcast_within,
    let,
    lower_ascii,
    read_table,
    split_words,
)
from starforge.session import materialize


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct runs of ``window`` words with the items that hold them: ``words, items``.

    An item of fewer words is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             split_words(lower_ascii(F.col("text")), PUNCTUATION).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    return (words.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window)))
                    .alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document repeat a benchmark passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are lower-cased (A-Z) runs of letters, digits and non-ASCII
    characters. Returns one row per document: ``doc_id, n_words, n_hit`` (words inside an
    occurrence of a window), ``items`` (ids of items with an occurring window, as strings
    in order). Null texts have no words, null item ids are not listed, repeated rows give
    repeated results, and an empty benchmark hits nothing.
    """
    windows = materialize(benchmark_windows(benchmark, window), "windows")
    vocabulary = broadcast_within(windows.select(F.explode("words").alias("word")).distinct())
    tokens = docs.select("doc_id", split_words(lower_ascii(F.col("text")), PUNCTUATION)
                         .alias("words"))

    counts = (tokens.select(F.explode("words").alias("word")).join(vocabulary, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # A window with a word that the corpus lacks occurs nowhere: the inner join drops it
    # unless all of its words are counted.
    rarest = Window.partitionBy("words").orderBy("n", "word", "at")
    prefix = (windows.select("words", "items", F.posexplode("words").alias("at", "word"))
              .join(counts, "word")
              .withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("words")))
              .withColumn("rank", F.row_number().over(rarest))
              .where((F.col("rank") == 1) & (F.col("found") == F.size("words")))
              .select("word", "at", F.col("words").alias("passage"), "items"))
    prefix = broadcast_within(prefix)

    start = F.col("pos") - F.col("at")
    candidates = (tokens.select("doc_id", F.size("words").alias("n"),
                                F.posexplode("words").alias("pos", "word"))
                  .join(prefix, "word")
                  .where((start >= 0) & (start + F.size("passage") <= F.col("n")))
                  .groupBy(F.col("doc_id").alias("of_doc"))
                  .agg(F.collect_list(F.struct(start.alias("start"), "passage", "items"))
                       .alias("candidates")))

    joined = (docs.select("doc_id", "text")
              .join(candidates, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left"))
    words = split_words(lower_ascii(F.col("text")), PUNCTUATION)
    possible = F.coalesce(F.col("candidates"), F.array())
    verified = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.filter(possible, lambda c: F.slice(w, c["start"] + 1, F.size(c["passage"]))
                 == c["passage"]).alias("hits")))
    covered = F.flatten(F.transform("v.hits", lambda h: F.sequence(
        h["start"], h["start"] + F.size(h["passage"]) - 1)))
    return joined.select("doc_id", verified.alias("v")).select(
        "doc_id", "v.n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("v.hits", lambda h: h["items"]))))
        .alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, hit words and benchmark items, in digest form."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
