"""Group spelling variants of words by a trie of letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Letters form 16 groups, and a word's counts of them, one after the other, are its path in a
trie. A near word has at most one letter more in one group and one less in another, so a
depth-first search that may spend one surplus and one deficit reaches it. Words at a leaf
are verified: one half of a word is the same in any near word, and pairs that share a half
are compared letter by letter.

The first levels of the trie deal the work out to tasks. Each word lives in one subtree and
visits those that its budget reaches, in one direction only, so that each pair is found
once. Subtrees with very many words are searched in pairs of blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.hashing import word_hashes
from starforge.llm.text import lower_ascii, read_table
from starforge.session import materialize

#: Letters from A to Z and those of the Latin-1 block.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: The group of a letter is its code point modulo 16. Groups of common letters come first.
GROUP_ORDER = [5, 1, 14, 15, 9, 4, 2, 3, 8, 12, 13, 7, 0, 6, 10, 11]
#: Levels that deal words out to tasks.
TOP = 3
#: Words of a subtree that one task holds for each of its two blocks.
BLOCK_WORDS = 200_000
#: Pairs of a word and a leaf that are compared at a time.
BATCH_PAIRS = 2_000_000

_LEVELS = len(GROUP_ORDER)


def letter_runs(text: Column) -> Column:
    """The words of a text: whole runs of letters, with A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def letter_counts(words: list[str]) -> np.ndarray:
    """The path of each word: 16 counts of four bits, the first level in the highest.

    Counts end at 15. Near words still differ by one at most there.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    cells = np.repeat(np.arange(len(words)) * _LEVELS, lengths) + codes % _LEVELS
    counts = np.bincount(cells, minlength=_LEVELS * len(words)).reshape(-1, _LEVELS)
    path = np.zeros(len(words), np.uint64)
    for group in GROUP_ORDER:
        path = (path << np.uint64(4)) | np.minimum(counts[:, group], 15).astype(np.uint64)
    return path


def near_leaves(leaves: np.ndarray, own: np.ndarray, path: np.ndarray, query: np.ndarray,
                level: int, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search for the leaves that queries can reach: ``query, leaf`` numbers.

    ``leaves`` are the trie's paths in order, ``own`` those of the queries and ``path`` the
    nodes they have come to. Leaves before a query's own path are left out.
    """
    if level == _LEVELS:
        yield query, np.searchsorted(leaves, path)
        return
    shift = np.uint64(4 * (_LEVELS - 1 - level))
    below = (np.uint64(1) << shift) - np.uint64(1)
    count = ((own >> shift) & np.uint64(15)).astype(np.int64)
    for change, allowed in ((0, True), (1, surplus), (-1, deficit)):
        if not allowed:
            continue
        fits = (count + change >= 0) & (count + change <= 15)
        node = path[fits] | ((count[fits] + change).astype(np.uint64) << shift)
        first = leaves[np.minimum(np.searchsorted(leaves, node), len(leaves) - 1)]
        lives = (first >= node) & (first <= node | below) & (node | below >= own[fits])
        if lives.any():
            yield from near_leaves(leaves, own[fits][lives], node[lives], query[fits][lives],
                                   level + 1, surplus - (change > 0), deficit - (change < 0))


def same_letters(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int
                 ) -> np.ndarray:
    """How many letters agree from places ``a`` and ``b`` on, forwards or backwards."""
    same, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        going = going[same[going] < most[going]]
        at = same[going] * step
        going = going[codes[a[going] + at] == codes[b[going] + at]]
        same[going] += 1
    return same


class WordTable:
    """Words of a subtree in one array of code points."""

    def __init__(self, words: list[str]):
        self.words = words
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.end = np.cumsum(self.length)

    def halves(self, shorter: int) -> list[np.ndarray]:
        """Hashes of both halves, if the shorter word of a pair lacks ``shorter`` letters.

        One of them is the same in a near word: the letters before the middle of the
        shorter word, or as many at the end as that leaves.
        """
        front = [(w[:(len(w) - shorter) // 2], len(w) - shorter) for w in self.words]
        back = [(w[len(w) - (n - n // 2):], n) for w, (_, n) in zip(self.words, front, strict=True)]
        return [word_hashes([f"{side}{n} {part}".encode("utf-8", "surrogatepass") for part, n in parts])
                for side, parts in (("<", front), (">", back))]

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        short = np.minimum(self.length[a], self.length[b])
        long = np.maximum(self.length[a], self.length[b])
        front = same_letters(self.codes, self.end[a] - self.length[a], self.end[b] - self.length[b],
                             short, 1)
        back = same_letters(self.codes, self.end[a] - 1, self.end[b] - 1, short, -1)
        return (long - short <= 1) & (front < long) & (front + back >= long - 1)


def near_pairs(table: WordTable, path: np.ndarray, target: np.ndarray, surplus: np.ndarray,
               deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a later target that are one edit apart, as row numbers."""
    targets = np.flatnonzero(target)
    leaves, leaf = np.unique(path[targets], return_inverse=True)
    mix = np.uint64(0x9E3779B97F4A7C15)
    halves = [table.halves(s) for s in (0, 1)]
    keys = np.concatenate([h[targets] + leaf.astype(np.uint64) * mix for both in halves for h in both])
    order = np.argsort(keys)
    keys, of_key = keys[order], np.tile(targets, 4)[order]
    top = ~((np.uint64(1) << np.uint64(4 * (_LEVELS - TOP))) - np.uint64(1))
    node = path[targets[:1]] & top
    found = [np.zeros((2, 0), np.int64)]

    def compare(query: np.ndarray, reached: np.ndarray) -> None:
        for half in (h for both in halves for h in both):
            wanted = half[query] + reached.astype(np.uint64) * mix
            low = np.searchsorted(keys, wanted)
            n = np.searchsorted(keys, wanted, side="right") - low
            a = np.repeat(query, n)
            b = of_key[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(len(a))]
            good = (path[a] < path[b]) | ((path[a] == path[b]) & (rank[a] < rank[b]))
            a, b = a[good], b[good]
            good = table.one_edit_apart(a, b)
            found.append(np.stack([a[good], b[good]]))

    rank = np.empty(len(path), np.int64)
    rank[np.argsort(np.array(table.words, dtype=object), kind="stable")] = np.arange(len(path))
    for budget in ((1, 1), (1, 0), (0, 1), (0, 0)):
        query = np.flatnonzero(~target & (surplus == budget[0]) & (deficit == budget[1]))
        if not len(query):
            continue
        for rows, reached in near_leaves(leaves, path[query], np.repeat(node, len(query)), query,
                                         TOP, *budget):
            for i in range(0, len(rows), BATCH_PAIRS):
                compare(rows[i:i + BATCH_PAIRS], reached[i:i + BATCH_PAIRS])
    return np.unique(np.concatenate(found, axis=1), axis=1)


def nearest_in_subtree(frame: pd.DataFrame) -> pd.DataFrame:
    """For each word with near ones here, how many there are and the most frequent."""
    target = frame["target"].to_numpy()
    table = WordTable(frame["word"].tolist())
    n, path = frame["n"].to_numpy(), frame["path"].to_numpy().view(np.uint64)
    if not target.any() or target.all():
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
    a, b = near_pairs(table, path, target, frame["surplus"].to_numpy(), frame["deficit"].to_numpy())
    pairs = pd.DataFrame({"row": np.concatenate([a, b]), "near": np.concatenate([b, a])})
    words = frame["word"].to_numpy()
    pairs = pairs.assign(word=words[pairs["row"]], form=words[pairs["near"]], form_n=n[pairs["near"]])
    pairs = pairs.sort_values(["form_n", "form"], ascending=[False, True])
    best = pairs.groupby("word", sort=False)
    return best[["form_n", "form"]].first().assign(n_near=best.size()).reset_index()[
        ["word", "n_near", "form_n", "form"]]


def in_subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word as a target where it lives and as a query wherever its budget reaches."""
    steps = [s for s in itertools.product((-1, 0, 1), repeat=TOP)
             if s.count(1) <= 1 and s.count(-1) <= 1 and s >= (0,) * TOP]
    for frame in frames:
        path = letter_counts(frame["word"].tolist())
        counts = np.stack([(path >> np.uint64(4 * (_LEVELS - 1 - i))).astype(np.int64) & 15
                           for i in range(TOP)])
        weights = 16 ** np.arange(TOP)[::-1]
        frame = frame.assign(path=path.view(np.int64), surplus=1, deficit=1)
        yield frame.assign(subtree=weights @ counts, target=True)
        for step in steps:
            moved = counts + np.array(step)[:, None]
            fits = ((moved >= 0) & (moved <= 15)).all(axis=0)
            yield frame[fits].assign(subtree=weights @ moved[:, fits], target=False,
                                     surplus=1 - step.count(1), deficit=1 - step.count(-1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for each of the distinct words that has near ones.

    ``words`` has ``word`` and its count ``n``. ``form`` is the most frequent near word, the
    first in code point order of several.
    """
    placed = materialize(words.select("word", "n").mapInPandas(
        in_subtrees, "word string, n long, path long, surplus int, deficit int, subtree int, "
                     "target boolean"), "subtrees")
    # One small row for each node at the top of the trie.
    blocks = (placed.groupBy("subtree").agg(
        F.ceil(F.count_if("target") / BLOCK_WORDS).cast("int").alias("targets"),
        F.ceil(F.count_if(~F.col("target")) / BLOCK_WORDS).cast("int").alias("queries"))
        .where("targets > 0"))

    def numbers(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    own = F.pmod(F.xxhash64("word"), F.when(F.col("target"), F.col("targets"))
                 .otherwise(F.col("queries"))).cast("int")
    dealt = (placed.join(blocks, "subtree").withColumn("own", own)
             .withColumn("other", F.explode(F.when(F.col("target"), numbers("queries"))
                                            .otherwise(numbers("targets"))))
             .withColumn("a", F.when(F.col("target"), F.col("own")).otherwise(F.col("other")))
             .withColumn("b", F.when(F.col("target"), F.col("other")).otherwise(F.col("own"))))
    found = (dealt.select("subtree", "a", "b", *placed.columns[:5], "target")
             .groupBy("subtree", "a", "b").applyInPandas(
                 nearest_in_subtree, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that at most ``steps`` forms lead to."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("onward"))
        roots = materialize(roots.join(onward, F.col("root") == F.col("at"), "left")
                            .select("word", F.coalesce("onward", "root").alias("root")), "roots")
    return roots


def group_spellings(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
                    ) -> DataFrame:
    """Groups of spelling variants: ``word, form, root, n, n_near, form_n``.

    ``words`` has a column ``word``, with one row for each occurrence; other columns are
    ignored. Words of ``min_length`` or more code points that occur at least ``min_count``
    times take part. A word's ``form`` is its most frequent near word (the first in code
    point order of several) if that is at least ``ratio`` (2 or more) times as frequent, else
    null; ``root`` is where forms lead in the end. ``n`` counts the word, ``n_near`` its near
    words and ``form_n`` its form. Null words are skipped; an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to an end")
    counted = materialize(words.where(F.length("word") >= min_length).groupBy("word")
                          .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(counted)
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = materialize(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    most = counted.agg(F.max("n")).first()[0] or 1
    # Each form is at least ``ratio`` times as frequent as the word before it.
    steps = 1 + int(math.log(max(1, most / max(1, min_count)), ratio))
    roots = follow_forms(known.where("form is not null").select("word", "form"), steps)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of spelling variants among the words of all documents."""
    docs = read_table(spark, data_dir, "documents")
    return group_spellings(docs.select(F.explode(letter_runs(F.col("text"))).alias("word")))
