"""Deal out the places of a corpus that can repeat, so that tasks can compare them exactly.

Of every window (a fixed number of bytes or words) the smallest hash of its short grams is
its mark. Equal windows have equal marks, and neighbouring windows mostly share one, so
marks are few. A mark that occurs once rules its windows out. What is left is sent out by
mark, once, as extracts that span all neighbouring windows with that mark. Extracts overlap,
so they take several times the room of the text they come from; they move compressed, many
at a time. Marks with very many places are split further, by the content of the window, so
that the distinct extracts of a mark fit into memory.

A task gets the extracts of a mark in the order of their places and finds the windows that
came before, by the index that the calling operator builds. Texts are shuffled once, by
document, compressed too.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starforge.llm.hashing import word_hashes

#: Places of one mark beyond which its windows are dealt out one by one.
COMMON = 20_000
#: Rows that a task collects from several documents before it passes them on.
BATCH_ROWS = 50_000
#: Extracts that a task collects before it compresses them; the more, the smaller they get.
PACK_ROWS = 200_000

#: Tells which of the first n units of a text are repeated.
Covered = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class Units:
    """How an operator reads texts: what a window is made of.

    ``read`` turns a text into units; ``grams`` hashes each run of ``gram`` units;
    ``extract`` gives the bytes of the units from a start to a stop. ``inside`` says whether
    repeats within one document count. ``classes`` takes extracts and returns a number for
    each window of each extract in turn, the same number for equal windows only.
    """

    window: int
    gram: int
    inside: bool
    read: Callable[[str | None], object]
    grams: Callable[[object], np.ndarray]
    extract: Callable[[object, int, int], bytes]
    classes: Callable[[list[bytes]], np.ndarray]


def marked_runs(grams: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first window and end of each run of windows with one mark.

    A mark is the smallest of ``span`` successive grams. One gram is in ``span`` windows, so
    longer runs repeat it; they are cut, to bound the length of extracts.
    """
    least, width = grams, 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        rest = span - width
        least = np.minimum(least[:-rest], least[rest:])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(starts[1:], len(least))
    pieces = -(-(ends - starts) // span)
    run = np.repeat(np.arange(len(starts)), pieces)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = starts[run] + nth * span
    return least[first].view(np.int64), first, np.minimum(first + span, ends[run])


def pack(rows: pd.DataFrame) -> bytes:
    """Rows as one compressed piece."""
    out = io.BytesIO()
    rows.reset_index(drop=True).to_feather(out, compression="zstd")
    return out.getvalue()


def unpack(packed: bytes) -> pd.DataFrame:
    return pd.read_feather(io.BytesIO(packed))


@F.pandas_udf(BinaryType())
def pack_text(texts: pd.Series) -> pd.Series:
    """Each text as the length of its UTF-8 form, in 8 bytes, and that form compressed."""
    def packed(text: str) -> bytes:
        data = text.encode()
        return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)

    return texts.map(packed, na_action="ignore")


def unpack_text(packed: bytes | None) -> str | None:
    if packed is None:
        return None
    return pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True).decode()


def in_frames(pieces: Iterator[tuple], names: list[str], size: int = BATCH_ROWS
              ) -> Iterator[pd.DataFrame]:
    """Rows of many documents in few frames. A piece is a ``doc_id`` and its columns."""
    def frame(waiting: list[tuple]) -> pd.DataFrame:
        ids, *columns = zip(*waiting, strict=True)
        return pd.DataFrame({"doc_id": np.repeat(ids, list(map(len, columns[0]))),
                             **dict(zip(names, map(np.concatenate, columns), strict=True))})

    waiting, rows = [], 0
    for piece in pieces:
        waiting.append(piece)
        rows += len(piece[1])
        if rows >= size:
            yield frame(waiting)
            waiting, rows = [], 0
    if waiting:
        yield frame(waiting)


def lists_by_id(rows: DataFrame, **columns: str) -> DataFrame:
    """``doc_id`` and the values of some columns as lists in one order, under new names.

    Plain rows move, as they take less room than many short lists.
    """
    return (rows.select("doc_id", *columns).repartition("doc_id").groupBy("doc_id")
            .agg(F.collect_list(F.struct(*columns)).alias("all"))
            .select("doc_id", *(F.col(f"all.{c}").alias(name) for c, name in columns.items())))


def repeated_windows(texts: DataFrame, numbered: DataFrame, units: Units) -> DataFrame:
    """The windows of each document that occur earlier: ``doc_id, rows, starts, counts``.

    The arrays list runs of neighbouring windows: the row that each lies in, its first window
    and the number of its windows.

    ``texts`` has ``doc_id`` (a whole number, never null) and ``text``; ``numbered`` has the
    texts compressed and a ``row``, which tells rows that share an id apart. Earlier means in a document with a
    smaller id or, if ``units.inside``, at a smaller start under the same id. Documents
    without such windows have no row.
    """
    span = units.window - units.gram + 1

    def runs(text: str | None):
        read = units.read(text)
        # 48 bits tell marks apart well enough, and move in less room than 64.
        grams = units.grams(read) >> np.uint64(16)
        return (read, grams, *marked_runs(grams, span)) if len(grams) >= span else None

    def marks_of(doc_id: int, text: str | None) -> Iterator[tuple]:
        if found := runs(text):
            grams, (mark, times) = found[1].view(np.int64), np.unique(found[2], return_counts=True)
            if units.inside:
                # Equal windows have the marked gram in one place each, even if they are
                # neighbours with one mark.
                at = np.minimum(np.searchsorted(mark, grams), len(mark) - 1)
                times = np.bincount(at[mark[at] == grams], minlength=len(mark))
            yield doc_id, mark, times

    def extracts_of(doc_id: int, packed: bytes | None, row: int, shared: np.ndarray | None,
                    common: np.ndarray | None) -> Iterator[tuple]:
        found = runs(unpack_text(packed)) if shared is not None else None
        if found is None:
            return
        read, _, mark, first, end = found
        among = np.sort(shared)
        keep = among[np.minimum(np.searchsorted(among, mark), len(among) - 1)] == mark
        mark, first, end = mark[keep], first[keep], end[keep]
        alone = np.zeros(0, np.int64)
        if common.any():  # one window each, marked by their content alone
            many = np.isin(mark, shared[common.astype(bool)])
            alone = np.concatenate(list(map(np.arange, first[many], end[many])))
            mark, first = np.concatenate([mark[~many], alone]), np.concatenate([first[~many], alone])
            end = np.concatenate([end[~many], alone + 1])
        found = [units.extract(read, a, b + units.window - 1)
                 for a, b in zip(first.tolist(), end.tolist(), strict=True)]
        if len(alone):
            mark[-len(alone):] = word_hashes(found[-len(alone):]).view(np.int64)
        yield doc_id, mark, first, end - first, np.full(len(mark), row), np.array(found, dtype=object)

    def each(frames: Iterator[pd.DataFrame], rows_of: Callable[..., Iterator[tuple]]
             ) -> Iterator[tuple]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield from rows_of(*row)

    def marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return in_frames(each(frames, marks_of), ["mark", "times"])

    def packs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Extracts of many documents, compressed together by the part they belong to."""
        names = ["mark", "start", "windows", "row", "extract"]
        for rows in in_frames(each(frames, extracts_of), names, PACK_ROWS):
            groups = rows.groupby(rows["mark"].to_numpy() % parts)
            yield pd.DataFrame([(part, pack(group)) for part, group in groups], columns=["part", "pack"])

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from map(unpack, frame["pack"])

    def repeats_in(rows: pd.DataFrame, known: int) -> pd.DataFrame:
        """Runs of repeated windows in all rows but the first ``known``, which came before."""
        mark, doc, start, windows = (rows[c].to_numpy() for c in ("mark", "doc_id", "start", "windows"))
        code, distinct = pd.factorize(rows["extract"])
        kind = units.classes(distinct.tolist())
        # Where the windows of each distinct extract begin in ``kind``.
        sizes = np.empty(len(distinct), np.int64)
        sizes[code] = windows
        begin = np.cumsum(sizes) - sizes

        row = np.repeat(np.arange(len(rows)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        kind, doc_of, place = kind[begin[code[row]] + nth], doc[row], start[row] + nth
        # Extracts of one text do not overlap in windows, so the windows of a mark are in
        # order like the extracts. Only those of rows that share an id can need sorting.
        order = np.arange(len(row))
        same = (doc_of[1:] == doc_of[:-1]) & (mark[row[1:]] == mark[row[:-1]])
        if (same & (place[1:] < place[:-1])).any():
            order = np.lexsort((place, doc_of))
        of_kind = np.empty(kind.max() + 1, np.int64)
        of_kind[kind[order[::-1]]] = order[::-1]  # the last one written is the first place
        first = of_kind[kind]
        again = doc_of[first] < doc_of
        if units.inside:
            again |= place[first] < place
        again &= row >= known
        follows = (nth[1:] > 0) & again[:-1] & again[1:]
        heads = np.flatnonzero(again & ~np.concatenate([[False], follows]))
        stops = np.flatnonzero(again & ~np.concatenate([follows, [False]]))
        return pd.DataFrame({"doc_id": doc_of[heads], "row": rows["row"].to_numpy()[row[heads]],
                             "start": place[heads], "count": stops - heads + 1})

    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Takes rows by mark and place. Of a mark that goes on in the next frame, each
        distinct extract is kept with its first place."""
        known = None
        for frame in frames:
            if len(frame):
                rows = pd.concat([known, frame], ignore_index=True)
                yield repeats_in(rows, len(rows) - len(frame))
                known = rows[rows["mark"] == rows["mark"].iloc[-1]].drop_duplicates("extract")

    by_mark = Window.partitionBy("mark")
    places = F.sum("times").over(by_mark)
    uses = places if units.inside else F.count(F.lit(1)).over(by_mark)
    shared = lists_by_id(texts.mapInPandas(marks, "doc_id long, mark long, times long")
                         .withColumn("uses", uses).withColumn("common", places > COMMON)
                         .where("uses > 1"),
                         mark="shared", common="common")
    # A left join, so that this and the caller's join can use the same shuffled texts.
    found = numbered.join(shared, "doc_id", "left")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extracts = (found.mapInPandas(packs, "part int, pack binary").repartitionById(parts, "part")
                .mapInPandas(unpacked, "doc_id long, mark long, start long, windows long, row int, "
                                       "extract binary"))
    again = extracts.sortWithinPartitions("mark", "doc_id", "start").mapInPandas(
        resolve, "doc_id long, row int, start long, count long")
    return lists_by_id(again, row="rows", start="starts", count="counts")


def cut_repeats(docs: DataFrame, units: Units, cut: Callable[[str | None, Covered], tuple],
                columns: str) -> DataFrame:
    """``doc_id`` and what ``cut`` returns for each text: a tuple of ``columns``.

    ``cut`` gets the text and a function that tells which of its first n units lie in
    repeated windows. Rows with a null id repeat nothing and are repeated by nothing.
    """
    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
        for frame in frames:
            rows = []
            for doc_id, packed, row, in_row, starts, counts in frame.itertuples(index=False):
                runs = None if in_row is None else (starts[in_row == row], counts[in_row == row])
                rows.append((doc_id, *cut(unpack_text(packed), lambda n, runs=runs: covered(n, runs, units.window))))
            yield pd.DataFrame(rows, columns=names)

    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = every.where("doc_id IS NOT NULL")
    numbered = texts.withColumn("text", pack_text("text")).withColumn(
        "row", F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
    found = numbered.join(repeated_windows(texts, numbered, units), "doc_id", "left")
    # Null ids never pass through pandas, which would turn the ids beside them into floats.
    nameless = every.where("doc_id IS NULL").select(
        F.lit(0).cast("long").alias("doc_id"), pack_text("text").alias("text"), F.lit(0).alias("row"),
        *(F.lit(None).cast("array<long>").alias(c) for c in ("rows", "starts", "counts")))
    schema = f"doc_id long, {columns}"
    return found.mapInPandas(apply, schema).unionByName(
        nameless.mapInPandas(apply, schema).withColumn("doc_id", F.lit(None).cast("long")))


def covered(n: int, runs: tuple[np.ndarray, np.ndarray] | None, window: int) -> np.ndarray:
    """Which of ``n`` units lie in a window of some runs, given by their starts and counts."""
    change = np.zeros(n + 1, np.int64)
    if runs is not None:
        starts, counts = runs
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + (window - 1), -1)
    return np.cumsum(change[:n]) > 0
