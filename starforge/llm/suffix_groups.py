"""Remove repeated passages of words by grouping windows of a fixed number of words.

A passage repeats if a window of it does. Windows that can repeat are dealt out by the
smallest hash of their short runs of words, very common ones by a hash of the whole window,
so that each group fits into memory (``repeats``). In a group, runs of words are named by
doubling: the names of two neighbouring runs give that of the run twice as long. Windows
with the same name are repeats, and all but the first are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.hashing import run_hashes, word_hashes, words_of
from starforge.llm.repeats import Covered, Units, cut_repeats
from starforge.llm.text import read_table


def deep_nodes(extracts: list[bytes], depth: int) -> np.ndarray:
    """A number for each run of ``depth`` words, the same for equal runs only."""
    names: dict[bytes, int] = {}
    texts = [e.split() for e in extracts]
    node = np.array([names.setdefault(w, len(names)) for words in texts for w in words])
    left = np.concatenate([np.arange(len(words), 0, -1) for words in texts])
    level = 1
    while level < depth:
        step = min(level, depth - level)
        # Suffixes that end before the next level keep a name that is never asked for.
        pairs = node[:-step] * (node.max() + 1) + node[step:]
        node, level = np.unique(pairs, return_inverse=True)[1], level + step
    return node[left[:len(node)] >= depth]


def passage_units(window: int) -> Units:
    return Units(
        window=window, gram=max(1, window // 2), inside=True, read=words_of,
        grams=lambda words: run_hashes(word_hashes(words), max(1, window // 2)),
        extract=lambda words, start, stop: b" ".join(words[start:stop]),
        classes=lambda extracts: deep_nodes(extracts, window))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Texts without passages of ``window`` or more words that occur earlier in the corpus.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Returns ``doc_id, n_words, n_removed, kept`` (the kept words, joined by single spaces).
    Earlier means in a document with a smaller id, or before in the same document; repeats
    are judged on the input. Null and empty texts have no words, texts shorter than a window
    lose nothing, and neither do rows with a null id. In rows that share an id, a passage is
    earlier if it starts at a smaller word number, in whichever of them.
    """
    def cut(text: str | None, covered: Covered) -> tuple:
        words = words_of(text)
        gone = covered(len(words))
        kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
        return len(words), int(gone.sum()), kept.decode("utf-8", "replace")

    return cut_repeats(docs, passage_units(window), cut, "n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep without repeated passages of 20 words or more."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
