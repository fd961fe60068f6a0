"""Score the quality of documents with a Bradley-Terry model learned from preferences.

Labels say which documents are good. Every pair of a good and a bad one is a preference,
and the model gives each document a strength, linear in features of its text, such that
the logistic of the difference is the chance that the first is preferred. A quantile of
the strengths is the threshold between good and bad.

The model is fitted to every such pair of all labelled documents, without listing pairs:
what a document adds to a step depends on its own strength and on how the strengths of the
other kind are distributed. Features are written once, and each step sums over them where
they are. Scoring is a column function: it shuffles no text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import read_table
from starforge.session import materialize

#: The score that a document at the threshold gets.
THRESHOLD = 0.7
#: Strengths at which documents are counted while the model is fitted. Weaker or stronger
#: ones count as the first or last.
GRID = np.linspace(-50, 50, 5001)


def features(text: str | None) -> np.ndarray:
    """Numbers that describe how a text is written: 256 for its bytes, 8 for its words.

    All are shares or logarithms, so that they compare between short and long texts.
    A null text counts as empty and gives zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x]
    out = np.zeros(264)
    if not words:
        return out
    out[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
    distinct = len(set(words))
    pairs = len(words) - 1
    out[256:] = [
        np.log1p(len(words)) / 10,
        np.log1p(distinct) / np.log1p(len(words)),
        sum(map(str.__eq__, words, words[1:])) / max(1, pairs),
        len(set(zip(words, words[1:], strict=False))) / max(1, pairs) if pairs else 1.0,
        np.log1p(len(data) / len(words)),
        sum(map(str.isupper, words)) / len(words),
        sum(map(str.isalpha, words)) / len(words),
        len(set(lines)) / len(lines),
    ]
    return out


@dataclass(frozen=True)
class PairwiseRanker:
    """Strength ``weights @ (features - center) / scale`` and the threshold on it."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.center) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; :data:`THRESHOLD` at the threshold."""
        shifted = self.strength(x) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return logistic(shifted)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def matrix(x: pd.Series) -> np.ndarray:
    """Features of many rows from their float32 bytes."""
    return np.frombuffer(b"".join(x), np.float32).reshape(len(x), -1).astype(np.float64)


def summed(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(x, good)`` over blocks of rows, added up in the tasks that read them."""
    def block_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            part = of(matrix(frame["x"]), frame["good"].to_numpy(dtype=bool))
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()]})

    return (rows.mapInPandas(block_sums, "sums binary").rdd
            .map(lambda row: np.frombuffer(row.sums)).treeReduce(np.add))


def over_pairs(counts: np.ndarray, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each strength s of the grid, the sum of ``share(t - s)`` over counted strengths t."""
    gaps = np.linspace(2 * GRID[0], 2 * GRID[-1], 2 * len(GRID) - 1)
    return np.convolve(share(-gaps), counts, "valid")


def fit_ranker(rows: DataFrame, penalty: float = 1e-3) -> PairwiseRanker:
    """Fit strengths to all preferences between good and bad rows.

    ``rows`` has ``x``, features as float32 bytes, and ``good``; it is read in every step. The
    threshold is the quantile of the strengths at the share of bad rows. If either kind is
    missing there is nothing to learn, and every document passes.
    """
    width = len(features(""))
    number = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(number) < 2:
        return PairwiseRanker(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    total, pairs = sum(number.values()), number[True] * number[False]
    center = summed(rows, lambda x, good: x.sum(0)) / total
    scale = np.sqrt(summed(rows, lambda x, good: ((x - center) ** 2).sum(0)) / total) + 0.01

    def at(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = (x - center) / scale
        return z, np.clip(z @ weights, GRID[0], GRID[-1])

    def counted(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Rows by strength, each shared between its two neighbours on the grid."""
        place = (at(x, weights)[1] - GRID[0]) / (GRID[1] - GRID[0])
        low = np.minimum(place.astype(int), len(GRID) - 2)
        kind, high = len(GRID) * good, place - low
        return (np.bincount(kind + low, 1 - high, 2 * len(GRID))
                + np.bincount(kind + low + 1, high, 2 * len(GRID)))

    weights = np.zeros(width)
    for _ in range(60):
        now = weights
        bad_at, good_at = summed(rows, lambda x, good, w=now: counted(x, good, w)).reshape(2, -1)
        # Chance that a pair is in the wrong order, summed over a row's pairs, and its slope.
        wrong = [over_pairs(good_at, lambda gap: logistic(-gap)), over_pairs(bad_at, logistic)]
        steep = [over_pairs(n, lambda gap: logistic(gap) * logistic(-gap)) for n in (good_at, bad_at)]

        def step_sums(x: np.ndarray, good: np.ndarray, w=now, wrong=wrong, steep=steep) -> np.ndarray:
            z, strength = at(x, w)
            pull, curve = (np.where(good, np.interp(strength, GRID, kinds[1]),
                                    np.interp(strength, GRID, kinds[0])) / pairs
                           for kinds in (wrong, steep))
            return np.vstack([np.where(good, pull, -pull) @ z, (curve * good) @ z, (curve * ~good) @ z,
                              np.full(width, (curve * good).sum()), (z * curve[:, None]).T @ z]).ravel()

        slope, of_good, of_bad, mass, *squares = summed(rows, step_sums).reshape(-1, width)
        # The curvature as if the pairs of each row were spread over the other kind alike.
        cross = np.outer(of_good, of_bad) / mass[0]
        step = np.linalg.solve(np.array(squares) - cross - cross.T + penalty * np.eye(width),
                               slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break

    ranker = PairwiseRanker(center, scale, weights, 0.0)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(ranker.strength(matrix(x)), dtype="float64")

    # Halfway between the last strength that is bad by that share and the next one.
    cut = [(number[False] + half) / total for half in (-0.5, 0.5)]
    around = rows.select(F.percentile_approx(strength("x"), cut, 100_000)).first()[0]
    return replace(ranker, threshold=sum(around) / 2)


def described(text: Column) -> Column:
    """The features of a text column as float32 bytes."""
    @F.pandas_udf("binary")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float32).tobytes() for t in texts], dtype=object)

    return describe(text)


def fit_distinct(rows: DataFrame) -> PairwiseRanker:
    """Fit a ranker on features ``x`` and ``quality``; rows that read alike count once."""
    return fit_ranker(materialize(
        rows.where(F.col("quality").isNotNull()).select("x", (F.col("quality") > 0).alias("good"))
        .distinct(), "features"))


def train_ranker(labelled: DataFrame) -> PairwiseRanker:
    """Fit a ranker on ``text`` and ``quality`` (1 good, 0 bad; null rows are skipped)."""
    return fit_distinct(labelled.select(described(F.col("text")).alias("x"), "quality"))


def quality_score(text: Column, ranker: PairwiseRanker) -> Column:
    """The ranker's score of a text column; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ranker.score(features(t))) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: a stable share of 1 in ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def train_on_labels(docs: DataFrame, labels: DataFrame) -> PairwiseRanker:
    """A ranker fitted on all labelled documents that are not held out.

    Texts are described before they meet their labels, so that no text is moved.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return fit_distinct(docs.select("doc_id", described(F.col("text")).alias("x")).join(known, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; 1 is predicted from a score of 0.7 upwards."""
    docs = read_table(spark, data_dir, "documents")
    ranker = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), ranker).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
