"""Score texts by a language model that reads words as subword lattices.

A vocabulary of subword pieces with scores gives every piece a first probability. How often
the training documents' words use each piece, over all ways to cut them, corrects it. Words
of the training documents are pieces as well, so that text like theirs is as likely as it is
frequent; the vocabulary's pieces spell the words that are new. The probability of a word is
the sum over all ways to cut it, found by a forward recursion over its characters. A text's
score is the log probability of its words and of its end.

Beside it stands an add-one estimate from the training documents' word counts. Words are
counted with partial sums before any shuffle, and the lattice runs for each distinct
word, not for each occurrence. When texts are scored, frequent words (a bounded number, by
their share of all tokens) are looked up in a broadcast table and only the rest is shuffled.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import lower_ascii, read_table, split_words
from starforge.session import materialize

#: Starts a word in the piece vocabulary.
WORD_START = "▁"
#: Stands for the end of a text among words, as no word holds white space.
END = "\n"
#: Share of probability for characters outside the vocabulary, spelled as bytes.
SPELLED = 1e-4
#: Uses of a piece, on average, that its first probability is worth beside the counted ones.
PRIOR_USES = 0.1
#: Forward sums below this are scaled up, so that long words do not vanish.
TINY = 1e-200


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece in a sentencepiece model file.

    Unigram models store log probabilities. Merge models store the negative rank of a
    piece instead; ranked pieces weigh 1 / (rank + 1), as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if all(score == int(score) for score in pieces.values()):
        pieces = {p: -math.log(1 - score) for p, score in pieces.items()}
    total = math.log(sum(map(math.exp, pieces.values())) / (1 - SPELLED))
    return {p: score - total for p, score in pieces.items()}


def with_endings(scores: Mapping[str, float]) -> dict[str, float]:
    """The scores and, with no probability, all endings of pieces that are no pieces."""
    endings = {piece[i:] for piece in scores for i in range(1, len(piece))}
    return dict.fromkeys(endings, -math.inf) | dict(scores)


def word_log_probability(word: str, scores: Mapping[str, float], longest: int,
                         ways: list[tuple[int, int, str, float]] | None = None) -> float:
    """Natural log of the summed probability of all ways to cut a word into pieces.

    ``scores`` has every ending of its pieces (:func:`with_endings`), and ``longest`` is the
    length of the longest one. A character can always be spelled by its bytes, so every word
    has a probability. ``ways`` is filled with the pieces that fit: the characters each lies
    between, and its share among all ways to cut the word up to its end. Spelled characters
    have the rest.
    """
    text, forward, scaled = WORD_START + word, [1.0], 0.0
    for stop in range(1, len(text) + 1):
        letter = text[stop - 1]
        size = 1 if letter < "\x80" else len(letter.encode("utf-8", "replace"))
        total, start, fitting = forward[-1] * (SPELLED / 256) ** size, stop - 1, []
        while start >= 0:
            score = scores.get(text[start:stop])
            if score is None:  # no piece ends like this
                break
            if score > -math.inf:
                way = forward[start] * math.exp(score)
                total += way
                if ways is not None:
                    fitting.append((start, way))
            start -= 1
        if ways is not None:
            ways += [(start, stop, text[start:stop], way / total) for start, way in fitting]
        forward.append(total)
        if total < TINY:
            forward[-longest:] = [f / TINY for f in forward[-longest:]]
            scaled += math.log(TINY)
    return math.log(forward[-1]) + scaled


def learn_pieces(words: DataFrame, scores: Mapping[str, float]) -> dict[str, float]:
    """Scores of the same pieces by how often each is expected in the column ``word``.

    Every distinct word counts once, as new words resemble rare ones more than frequent ones.
    """
    known, longest = with_endings(scores), max(map(len, scores))

    def expected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[str, float] = defaultdict(float)
        for frame in frames:
            for word in frame["word"]:
                ways: list[tuple[int, int, str, float]] = []
                word_log_probability(word, known, longest, ways)
                # Share of all ways to cut the word that have a cut at each character.
                last, cut, spelled = len(word) + 1, [0.0] * (len(word) + 1) + [1.0], 1.0
                for start, stop, piece, share in reversed(ways):
                    while last > stop:
                        cut[last - 1] += cut[last] * spelled
                        last, spelled = last - 1, 1.0
                    used = cut[stop] * share
                    spelled -= share
                    cut[start] += used
                    uses[piece] += used
        yield pd.DataFrame({"piece": list(uses), "uses": list(uses.values())})

    # At most one row for each piece of the vocabulary comes back.
    rows = (words.select("word").mapInPandas(expected, "piece string, uses double")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect())
    uses, prior = {r.piece: r.uses for r in rows}, PRIOR_USES * len(scores)
    total = (sum(uses.values()) + prior) / (1 - SPELLED)
    first = sum(map(math.exp, scores.values()))
    return {piece: math.log((uses.get(piece, 0.0) + prior * math.exp(score) / first) / total)
            for piece, score in scores.items()}


def word_table(tokens: DataFrame, scores: Mapping[str, float]) -> tuple[DataFrame, int]:
    """Every distinct token with its log10 probabilities, and the number of training tokens.

    ``tokens`` has ``word`` and ``train``. Columns: ``word``, ``seen`` (in training),
    ``uses`` (anywhere), ``base`` (add-one estimate) and ``logp`` (the model's).
    """
    counted = materialize(tokens.groupBy("word").agg(
        F.sum(F.col("train").cast("long")).alias("seen"), F.count(F.lit(1)).alias("uses")), "words")
    is_word = F.col("word") != END
    total, kinds, in_words, once = counted.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0),
        F.coalesce(F.sum(F.when(is_word, F.col("seen"))), F.lit(0)),
        F.count_if(is_word & (F.col("seen") == 1))).first()
    end_share = (total - in_words + 1) / (total + 2)
    # Words seen once tell how often a word is new.
    new_share = (once + 1) / (in_words + 2)
    pieces = learn_pieces(counted.where(is_word & (F.col("seen") > 0)), scores)
    known, longest = with_endings(pieces), max(map(len, pieces))

    def of_word(word: str, seen: int) -> float:
        spelled = math.log(new_share) + word_log_probability(word, known, longest)
        if not seen:
            return spelled
        whole = math.log((1 - new_share) * seen / in_words)
        return whole + math.log1p(math.exp(spelled - whole))

    def add_lattice(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["lattice"] = [math.log(end_share) if w == END else
                                math.log1p(-end_share) + of_word(w, seen)
                                for w, seen in zip(frame["word"], frame["seen"], strict=True)]
            yield frame

    modelled = counted.mapInPandas(add_lattice, "word string, seen long, uses long, lattice double")
    base = F.log10((F.col("seen") + 1) / F.lit(float(total + kinds + 1)))
    return modelled.select("word", "seen", "uses", base.alias("base"),
                           (F.col("lattice") / math.log(10)).alias("logp")), total


def score_texts(docs: DataFrame, train: Column, scores: Mapping[str, float],
                frequent: int = 200_000) -> DataFrame:
    """Log10 probability of every text under a model learned from some of them.

    ``docs`` has ``doc_id`` and ``text``; ``train`` says which rows the model may learn
    from, and ``scores`` are the pieces' first log probabilities. Returns one row per document:
    ``doc_id, n_tokens, n_known`` (seen in training), ``train_tokens, base_score``
    (add-one estimate) and ``score``. Words are separated by white space, with A-Z in
    lower case, and each text has one more token, its end; a null or empty text has only
    that. Rows that share an id are scored as one document. ``frequent`` bounds the
    broadcast table: words with at least a ``frequent``-th of all tokens.
    """
    words = F.array_append(split_words(lower_ascii(F.col("text"))), F.lit(END))
    tokens = docs.select("doc_id", train.alias("train"), F.explode(words).alias("word"))
    table, total = word_table(tokens, scores)
    table = materialize(table, "model")
    uses = table.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    common = F.col("uses") * frequent >= uses
    values = ["seen", "base", "logp"]

    def per_document(scored: DataFrame) -> DataFrame:
        return scored.groupBy("doc_id").agg(
            F.count(F.lit(1)).alias("n_tokens"), F.count_if(F.col("seen") > 0).alias("n_known"),
            F.sum("base").alias("base_score"), F.sum("logp").alias("score"))

    occurrences = tokens.select("doc_id", "word")
    looked_up = occurrences.join(F.broadcast(table.where(common).select("word", *values)),
                                 "word", "left")
    rare = (looked_up.where(F.col("seen").isNull()).select("doc_id", "word")
            .join(table.where(~common).select("word", *values), "word"))
    sums = per_document(looked_up.where(F.col("seen").isNotNull())).unionByName(per_document(rare))
    return sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str, model_file: str | None = None
                         ) -> DataFrame:
    """Score all documents, learning from six sevenths of them.

    ``model_file`` is a sentencepiece model; by default the file ``piece_bpe_32k.model``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out,
                         piece_scores(model_file))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
