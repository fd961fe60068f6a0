"""Group documents whose word shingles overlap, by an exact Jaccard set join.

Two documents are linked if their sets of shingles have a Jaccard similarity of at least
a threshold; a group is everything reachable by links. The work goes down in steps, each
of which can only drop documents that have no link:

1. Equal sets count once, through their smallest document.
2. Linked sets share many of their smallest hashes. Each set offers those to an index; it
   goes on only if enough of them are shared with a set of fitting size. This index has no
   pairs, so a passage in very many documents costs one row for each.
3. Among the few that are left, shingles are ordered by how rare they are. Linked sets then
   share one of the first, and all sets that share it form a family around one of them.
4. A family's inverted lists give the overlaps of its leader with all members. Members
   linked to the leader need no comparison among themselves. For each other member the
   overlaps are derived from the leader's, by the lists of only those shingles in which the
   two differ. Families too large for one task are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.hashing import run_hashes, word_hashes, words_of
from starforge.llm.text import read_table
from starforge.operators.graph import connected_components
from starforge.session import materialize

#: Shingles that one task of a large family holds for each of its two blocks.
BLOCK_SHINGLES = 4_000_000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of words; of all its words if they are fewer."""
    hashes = word_hashes(words_of(text, lower=True))
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def least_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any set it is linked to."""
    return -(-size * percent // 100)


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set in its component; set 0 leads the family."""
    sizes = np.array([len(s) for s in sets])
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    of_set = [flat[e - n:e] for e, n in zip(ends, sizes, strict=True)]
    lists = np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")]
    starts = np.searchsorted(np.sort(flat), np.arange(len(tokens) + 1))
    root = np.arange(len(sets))

    def overlaps(ids: np.ndarray) -> np.ndarray:
        members = [lists[starts[i]:starts[i + 1]] for i in ids]
        return np.bincount(np.concatenate(members) if members else [], minlength=len(sets))

    def join(member: int, common: np.ndarray) -> None:
        union = sizes[member] + sizes - common
        met = np.unique(root[100 * common >= percent * union])
        root[np.isin(root, met)] = met.min()

    leader, common = of_set[0], overlaps(of_set[0])
    join(0, common)
    for member in np.flatnonzero(root != root[0]):
        own = of_set[member]
        lost, gained = np.setdiff1d(leader, own), np.setdiff1d(own, leader)
        join(member, common - overlaps(lost) + overlaps(gained)
             if len(lost) + len(gained) < len(own) else overlaps(own))
    return root


def _sampled_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n, key`` (of the whole set) and ``first``, its smallest hashes.

    With ``k`` more hashes than the ``n - least_common + 1`` of which linked sets share
    one, they share ``k`` + 1; ``k`` is a tenth of the set.
    """
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                found = shingle_set(text, words)
                n = len(found)
                key = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)
                first = found[:n - least_common(n, percent) + 1 + n // 10].view(np.int64)
                rows.append((doc_id, n, key, first))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "key", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {kind}, n long, key long, first array<long>")


def _survivors(sampled: DataFrame, percent: int) -> DataFrame:
    """Representatives that share enough of their first hashes with sets of fitting size."""
    by_token = Window.partitionBy("token").orderBy("n", "doc_id")
    smaller, larger = F.lag("n").over(by_token), F.lead("n").over(by_token)
    fits = ((100 * F.coalesce(smaller, F.lit(0)) >= percent * F.col("n"))
            | (100 * F.col("n") >= percent * larger))
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 10))
    return (sampled.select("doc_id", "n", F.explode("first").alias("token"))
            .withColumn("fits", fits).where("fits").groupBy("doc_id", "n")
            .agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= needed)
            .select("doc_id"))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``leader, doc_id``: all that share a necessary rare shingle with their leader."""
    tokens = sets.select("doc_id", "n", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    own = Window.partitionBy("doc_id")
    necessary = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    unshared = F.col("n") - F.count(F.lit(1)).over(own)
    first = (tokens.join(shared, "token")
             .withColumn("rank", F.row_number().over(own.orderBy("uses", "token")) + unshared)
             .where(F.col("rank") <= necessary))
    leaders = first.groupBy("token").agg(F.min("doc_id").alias("leader"),
                                         F.count(F.lit(1)).alias("n_sharing")).where("n_sharing > 1")
    return first.join(leaders, "token").select("leader", "doc_id").distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Shingles are runs of
    ``words`` white-space separated words with A-Z in lower case; a text with fewer words is
    one shingle. Documents are linked from ``percent`` per cent Jaccard similarity, compared
    exactly. ``component_id`` is the smallest id of the group, the document's own if it has
    no link. Null and empty texts have no shingles and no links; rows with a null id
    come back without a group; rows that share an id share a group.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Null ids never pass through pandas, which would turn the ids beside them into floats.
    nameless = _sampled_sets(docs.where("doc_id IS NULL").withColumn("doc_id", F.lit(0).cast(kind)),
                             words, percent)
    docs = docs.where("doc_id IS NOT NULL")
    sampled = materialize(_sampled_sets(docs, words, percent), "sampled-sets")
    same = (sampled.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("same_as")))
    named = materialize(sampled.select("doc_id", "n", "key").join(same, ["key", "n"], "left")
                        .select("doc_id", "n", F.coalesce("same_as", "doc_id").alias("same_as")),
                        "equal-sets")
    single = named.where("doc_id = same_as AND n > 0").select("doc_id").distinct()
    left = materialize(_survivors(sampled.join(single, "doc_id", "left_semi")
                                  .dropDuplicates(["doc_id"]), percent), "survivors")

    def collect_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingle_set(t, words).view(np.int64) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n": list(map(len, found)),
                                "shingles": found})

    sets = materialize(
        docs.select("doc_id", "text").join(left, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInPandas(collect_sets, f"doc_id {kind}, n long, shingles array<long>"), "sets")

    families = materialize(_families(sets, percent), "families")
    weights = (families.join(sets.select("doc_id", "n"), "doc_id").groupBy("leader")
               .agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block")))
    # The leader goes to every pair of blocks, a member to all pairs with its own block.
    members = (families.where("leader != doc_id").join(weights, "leader").withColumn("block", block)
               .withColumn("other", F.explode(others))
               .select("leader", "doc_id", F.least("block", "other").alias("a"),
                       F.greatest("block", "other").alias("b")))
    tasks = members.unionByName(members.select("leader", F.col("leader").alias("doc_id"), "a", "b")
                                .distinct())

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.iloc[np.argsort(frame["doc_id"] != frame["leader"], kind="stable")]
        ids = frame["doc_id"].to_numpy()
        first = linked_members([np.asarray(s) for s in frame["shingles"]], percent)
        links = pd.DataFrame({"src": ids[first], "dst": ids})
        return links[links["src"] != links["dst"]]

    links = materialize(tasks.join(sets.select("doc_id", "shingles"), "doc_id")
                        .groupBy("leader", "a", "b")
                        .applyInPandas(compare, f"src {kind}, dst {kind}"), "links")
    ends = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("v", "same_as")
    return named.join(groups, "same_as", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "same_as").alias("component_id")).unionByName(nameless.select(
            F.lit(None).cast(kind).alias("doc_id"), F.col("n").alias("n_shingles"),
            F.lit(None).cast(kind).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents: runs of five words, 80% similarity or more."""
    return similar_groups(read_table(spark, data_dir, "documents"))
