"""Manifest of a dataset as Merkle trees, and proofs for many rows at once (octopus multiproof).

Every row has a hash, its leaf. The leaves of a source, in order of their ids, are hashed
in runs of 16, and so are the results, until one is left for each source; these are put
together in the same way to one root. The root pins down the whole dataset, and a row is
shown to belong to it by the hashes beside its path to the root.

Proofs of neighbouring rows need mostly the same hashes. Rows are therefore proved in
groups: a group lists the places in the trees that its proofs need and that it cannot
derive from its own leaves, the smallest such set; each is fetched once; interior hashes
are derived once for all; and every single proof is then put together without any more
data.

A source may hold most of the rows. Leaves are numbered by ranges of ids, and groups are
cut from those numbers, so no task depends on how large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import read_table
from starforge.session import materialize

#: Nodes that are hashed together.
RUN = 16
#: Neighbouring leaves that are proved together.
GROUP = RUN ** 3
#: Number of the tree over the sources; those of the sources start at 0.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(*fields: Column) -> Column:
    """SHA-256 of a row: ``-`` for each null, else its length in bytes, a colon and the value."""
    def printed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(printed, fields)), 256)


def in_order(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 on in the column ``name``, nulls first.

    Rows are sorted by ranges. Each range counts what it has of each group, and the counts
    of the ranges before it tell where its numbers start.
    """
    keys = [*group, *order]
    table = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("_at", F.monotonically_increasing_id())
                        .withColumn("_range", F.shiftright("_at", 33)), "ordered")
    counts = table.groupBy(*group, "_range").agg(F.min("_at").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (table.join(starts, [*group, "_range"])
            .withColumn(name, F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_range", "_first", "_before"))


@dataclass(frozen=True)
class Manifest:
    """The trees of a dataset.

    ``leaves`` has ``doc_id, leaf, presented``, the number of the source's ``tree``, the
    leaf's ``place`` in it and the tree's ``size``. ``nodes`` has ``tree, level, place,
    hash`` of every node, leaves included. ``root`` is null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    n_trees: int
    root: str | None


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of some trees, from the leaves on: ``tree, level, place, size, hash``.

    ``size`` is the number of nodes that the tree has on that level.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", "size", "hash")]
    while most > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "hash")))
        levels.append(materialize(
            levels[-1].where("size > 1")
            .groupBy("tree", (F.col("level") + 1).alias("level"),
                     F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("size") / RUN).alias("size"))
            .agg(F.sha2(F.array_join(run["hash"], ""), 256).alias("hash")), "nodes"))
        most = -(-most // RUN)
    return levels


def build_manifest(rows: DataFrame) -> Manifest:
    """The trees over ``rows``, which have ``doc_id``, ``source`` and the hash ``leaf``.

    ``presented`` may hold another hash of the same row, to be checked against the manifest;
    other columns are ignored. Sources are ordered by their bytes, leaves by ``doc_id`` and
    then by hash, nulls first; repeated rows are leaves of their own.
    """
    presented = F.col("presented" if "presented" in rows.columns else "leaf").alias("presented")
    hashed = materialize(rows.select("doc_id", "source", "leaf", presented)
                         .withColumn("row", F.monotonically_increasing_id()), "leaves")
    sizes = hashed.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    sources = materialize(in_order(sizes, [], ["source"], "tree")
                          .withColumnRenamed("source", "of_source"), "sources")
    leaves = materialize(in_order(
        hashed.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "leaf", "presented", "row", "tree", "size"),
        ["tree"], ["doc_id", "leaf", "row"], "place").drop("row"), "placed")

    n_trees = sources.count()
    levels = tree_levels(leaves.withColumnRenamed("leaf", "hash"))
    tops = [level.where("size = 1") for level in levels]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    over = materialize(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                       F.lit(n_trees).cast("long").alias("size"), "hash"), "subroots")
    levels += tree_levels(over)
    root = levels[-1].where(f"tree = {TOP} and size = 1").first()
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return Manifest(leaves, nodes.drop("size"), n_trees, root["hash"] if root else None)


def missing_places(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``level, place`` of the fewest nodes that, with these leaves, prove all of them."""
    level, known, missing = 0, np.unique(places), []
    while size > 1:
        parents = np.unique(known // RUN)
        run = (parents[:, None] * RUN + np.arange(RUN)).ravel()
        missing += [(level, int(p)) for p in np.setdiff1d(run[run < size], known)]
        level, known, size = level + 1, parents, -(-size // RUN)
    return missing


class TreeView:
    """The part of one tree that a group of rows sees."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self.sizes = [size]
        while self.sizes[-1] > 1:
            self.sizes.append(-(-self.sizes[-1] // RUN))
        self.known = {(0, place): value for place, value in leaves.items()} | fetched
        self.tails: dict[tuple[int, int], str] = {}
        own = set(leaves)
        for level in range(len(self.sizes) - 1):
            own = {place // RUN for place in own}
            for place in own:
                self.known[level + 1, place] = digest("".join(self.run(level, place * RUN)))

    @property
    def root(self) -> str:
        return self.known[len(self.sizes) - 1, 0]

    def run(self, level: int, place: int) -> list[str]:
        first = place // RUN * RUN
        return [self.known[level, p] for p in range(first, min(first + RUN, self.sizes[level]))]

    def proof(self, place: int, level: int = 0) -> str:
        """The hashes beside the path from a node to the root, one after the other."""
        if level == len(self.sizes) - 1:
            return ""
        if (level, place) not in self.tails:
            beside = self.run(level, place)
            del beside[place % RUN]
            self.tails[level, place] = "".join(beside) + self.proof(place // RUN, level + 1)
        return self.tails[level, place]

    def fold(self, place: int, value: str) -> str:
        """The root that follows if the leaf at ``place`` has the hash ``value``."""
        for level in range(len(self.sizes) - 1):
            if value == self.known[level, place]:
                return self.root
            run = self.run(level, place)
            run[place % RUN] = value
            value, place = digest("".join(run)), place // RUN
        return value


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Prove ``leaves``, all or some of the manifest's, and check what was presented.

    Returns ``doc_id, leaf, subroot, root, proof`` (the SHA-256 of all hashes beside the
    leaf's path, from the leaf's run to the root), ``folded_root`` (what follows from the
    presented hash and the proof) and ``verified``, whether that is the root.
    """
    n_trees, root = manifest.n_trees, manifest.root
    grouped = leaves.withColumn("part", F.floor(F.col("place") / GROUP))

    def list_missing(frame: pd.DataFrame) -> pd.DataFrame:
        tree, part = frame["tree"].iloc[0], frame["part"].iloc[0]
        own = missing_places(frame["place"].to_numpy(), int(frame["size"].iloc[0]))
        over = missing_places(np.array([tree]), n_trees)
        return pd.DataFrame([(tree, part, tree, *at) for at in own]
                            + [(tree, part, TOP, *at) for at in over],
                            columns=["for_tree", "part", "tree", "level", "place"], dtype="int64")

    wanted = grouped.select("tree", "part", "place", "size").groupBy("tree", "part").applyInPandas(
        list_missing, "for_tree long, part long, tree long, level int, place long")
    fetched = (wanted.join(manifest.nodes, ["tree", "level", "place"])
               .select("for_tree", "part", (F.col("tree") == TOP).alias("over"), "level", "place", "hash"))

    def expand(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        found: tuple[dict, dict] = ({}, {})
        for over, *at, value in nodes[["over", "level", "place", "hash"]].itertuples(index=False):
            found[over][tuple(at)] = value
        view = TreeView(int(rows["size"].iloc[0]), dict(zip(rows["place"], rows["leaf"], strict=True)),
                        found[0])
        tree = int(rows["tree"].iloc[0])
        top = TreeView(n_trees, {tree: view.root}, found[1])
        above = top.proof(tree)
        folded = [top.fold(tree, view.fold(place, value)) for place, value in
                  zip(rows["place"], rows["presented"], strict=True)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": view.root, "root": root,
            "proof": [digest(view.proof(place) + above) for place in rows["place"]],
            "folded_root": folded, "verified": [f == root for f in folded]})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return grouped.groupBy("tree", "part").cogroup(fetched.groupBy("for_tree", "part")).applyInPandas(
        expand, f"doc_id {kind}, leaf string, subroot string, root string, proof string, "
                "folded_root string, verified boolean")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf of every document, with its proof against the root of all documents."""
    docs = read_table(spark, data_dir, "documents")
    manifest = build_manifest(docs.select("doc_id", "source", row_hash(*map(F.col, FIELDS)).alias("leaf")))
    return prove(manifest, manifest.leaves)
