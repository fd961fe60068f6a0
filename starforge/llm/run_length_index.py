"""Remove strings that documents share, by a run-length compressed Burrows-Wheeler index.

Text that can repeat is dealt out to tasks (``repeats``), and each task indexes what it gets.
Sorting its suffixes puts equal strings next to each other, and the character before each
suffix gives the Burrows-Wheeler transform, which consists of few runs if the text repeats
itself. How far a suffix matches the one before it has to be compared only at the first
place of each run: anywhere else the match is that of the previous position, less one. The
matches are streamed in text order from those samples; long ones mark shared strings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.hashing import run_hashes
from starforge.llm.repeats import Covered, Units, cut_repeats
from starforge.llm.text import read_table

#: Bytes whose hashes mark the places at which shared strings can lie.
GRAM = 16


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number in text order, zeros after the end."""
    out = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def suffix_order(packed: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Order of the positions ``starts`` by the ``depth`` or more bytes that follow each.

    Ranks by some bytes, taken three times, give ranks by three times as many. Three ranks
    fit into one number in texts of up to two million bytes; in longer ones, two do.
    """
    n, width = len(packed), 8
    key = packed if width < depth else packed[starts]
    times = 3 if n < 2**21 - 1 else 2
    while width < depth:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.zeros(n + times * width, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        at = np.arange(n) if width * times < depth else starts
        key = rank[at]
        for i in range(1, times):
            key = key * (n + 1) + rank[at + i * width]
        width *= times
    return np.argsort(key)


def shared_strings(extracts: list[bytes], length: int) -> np.ndarray:
    """A number for each string of ``length`` bytes in the extracts, equal for equal strings."""
    # Byte values are shifted so that 0 can end an extract; 255 does not occur in UTF-8.
    text = np.frombuffer(b"\xff".join(extracts) + b"\xff", np.uint8) + np.uint8(1)
    n, packed = len(text), eight_bytes(text)
    sizes = np.fromiter(map(len, extracts), np.int64, len(extracts)) + 1
    left = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(n)
    # Only suffixes that begin with a whole string are indexed.
    starts = np.flatnonzero(left >= length)
    order = suffix_order(packed, starts, length)
    suffix, places = starts[order], np.arange(len(starts))
    before, row = text[suffix - 1], np.empty(len(starts), np.int64)
    row[order] = places
    # Where the suffixes one byte longer are not neighbours, a run starts too: they are not
    # indexed, or agree beyond the depth of the order and can lie in another order.
    longer = np.concatenate([[-2], np.where(starts[1:] == starts[:-1] + 1, row[:-1], -2)])[order]
    head = np.concatenate([[True], (before[1:] != before[:-1]) | (longer[1:] != longer[:-1] + 1)])

    # Matches at the run heads, in steps of eight bytes and then of one, until the end of
    # the extract is passed.
    rows = np.flatnonzero(head)[1:]
    a, b, match = suffix[rows], suffix[rows - 1], np.zeros(len(rows), np.int64)
    for values, step in ((packed, 8), (text, 1)):
        open_ = np.arange(len(rows))
        while len(open_):
            x, y = a[open_] + match[open_], b[open_] + match[open_]
            going = (match[open_] < left[a[open_]]) & (np.maximum(x, y) < n)
            open_, x, y = open_[going], x[going], y[going]
            open_ = open_[values[x] == values[y]]
            match[open_] += step
    sampled, known = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
    sampled[order[rows]], known[order[rows]], known[order[0]] = match, True, True
    last = np.maximum.accumulate(np.where(known, places, 0))
    streamed = sampled[last] - (places - last)

    number = np.empty(len(starts), np.int64)
    number[order] = np.cumsum(streamed[order] < length)
    return number


def byte_units(length: int) -> Units:
    gram = min(GRAM, length)

    def grams(data: np.ndarray) -> np.ndarray:
        if len(data) < gram:
            return np.zeros(0, np.uint64)
        if gram < 8:
            return run_hashes(data.astype(np.uint64), gram)
        packed = eight_bytes(data)[:len(data) - 7]
        mixed = ((packed[:len(data) - gram + 1] * np.uint64(0x9E3779B97F4A7C15))
                 ^ (packed[gram - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)))
        return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)

    return Units(
        window=length, gram=gram, inside=False, grams=grams,
        read=lambda text: np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8),
        extract=lambda data, start, stop: data[start:stop].tobytes(),
        classes=lambda extracts: shared_strings(extracts, length))


def remove_shared_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts, as UTF-8 bytes, without strings that a document with a smaller id has too.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Every byte in a shared string of at least ``length`` bytes is removed; strings are judged
    on the input and never cross documents. Returns ``doc_id, n_bytes, n_removed, n_spans``
    (runs of removed bytes) and ``kept``, binary, as a cut can fall inside a character. Null
    texts count as empty; short texts and rows with a null id lose nothing. Rows that share
    an id are each cut by what smaller ids hold, not by each other.
    """
    def cut(text: str | None, covered: Covered) -> tuple:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        gone = covered(len(data))
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        return len(data), int(gone.sum()), spans, data[~gone].tobytes()

    return cut_repeats(docs, byte_units(length), cut,
                       "n_bytes long, n_removed long, n_spans long, kept binary")


def shared_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep without strings of 50 bytes or more seen in earlier ones."""
    cut = remove_shared_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
