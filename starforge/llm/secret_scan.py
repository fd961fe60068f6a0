"""Find secrets in texts: known forms, plus tokens that a battery of tests finds random.

Known forms are matched by pattern. Further secrets are tokens that look encoded and in
which no test finds structure. The encoding (and so the alphabet) is inferred from the
characters; then three tests ask whether the token could be drawn from that alphabet at
random: a chi-squared test of uniform use, a runs test around the alphabet's middle and a
test of the correlation of neighbours. A token is reported unless the tests reject
randomness. How strong a rejection must be is set for each length class by controlling
the false discovery rate over all tokens of the corpus, because the same p-value means
less where many short tokens are tested.

Texts are read once and never shuffled; what crosses the cluster is a histogram of
p-values with a bounded number of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import let, read_table
from starforge.session import materialize

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
#: Patterns in the order in which spans at the same place are listed. A run of the last
#: two kinds that is too short holds no match that is long enough, so the least length
#: is part of the pattern.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
LEAST_ASSIGNED = 6
#: Tokens to test, and the alphabets they may use, smallest first.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[a-z0-9]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "^[A-Z0-9]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[A-Za-z0-9]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "^[A-Za-z0-9+/]+$": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: p-values are counted in steps of a quarter power of two, down to 2 ** -50.
STEPS, LEAST_P = 4, 2.0 ** -50

SPAN = "array<struct<start:int,stop:int,match:string>>"


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    The text between matches, as left by splitting at them, gives the distances.
    """
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("spans"))
        pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))

        def step(done: Column, pair: Column) -> Column:
            begin = done["at"] + pair["gap"]
            stop = begin + F.length(pair["match"])
            span = F.array(F.struct(begin.alias("start"), stop.alias("stop"),
                                    pair["match"].alias("match")))
            return F.struct(stop.alias("at"), F.concat(
                F.coalesce(done["spans"], F.array().cast(SPAN)), span).alias("spans"))

        placed = F.aggregate(F.slice(pairs, F.lit(1), F.size(found)), start, step)["spans"]
        return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(token: Column) -> Column:
    """p-value of "drawn at random from its alphabet", corrected for the three tests."""
    alphabet = F.coalesce(*[F.when(token.rlike(form), F.lit(letters))
                            for form, letters in ALPHABETS.items()])

    def battery(x: Column) -> Column:
        return let(F.struct(
            F.size(x["at"]).cast("double").alias("n"), x["k"].alias("k"), x["at"].alias("at"),
            F.transform(x["at"], lambda v: v - (x["k"] - 1) / 2).alias("c")), tests)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)

    def tests(x: Column) -> Column:
        n, k, c = x["n"], x["k"], x["c"]
        squares = total(F.transform(F.array_distinct(x["at"]), lambda s: F.pow(
            F.size(F.filter(x["at"], lambda v: v == s)).cast("double"), F.lit(2.0))))
        spread = 2 / (9 * (k - 1))
        uniform = _upper_tail((F.pow((k / n * squares - n) / (k - 1), F.lit(1 / 3))
                               - (1 - spread)) / F.sqrt(spread))
        following = F.slice(c, F.lit(2), F.size(c))
        pairs = F.slice(F.zip_with(c, following, lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                        F.lit(1), F.size(c) - 1)
        high = total(F.transform(c, lambda v: (v > 0).cast("double")))
        expected = 2 * high * (n - high) / n
        runs = total(F.transform(pairs, lambda p: ((p["a"] > 0) != (p["b"] > 0)).cast("double")))
        deviation = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        in_runs = 2 * _upper_tail(F.abs(runs - expected) / deviation)
        varies = F.greatest(total(F.transform(c, lambda v: v * v)), F.lit(1e-9))
        serial = 2 * _upper_tail(F.abs(total(F.transform(pairs, lambda p: p["a"] * p["b"])))
                                 / varies * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(uniform, in_runs, serial))

    return let(alphabet, lambda letters: let(F.struct(
        F.length(letters).cast("double").alias("k"),
        F.transform(F.split(token, ""), lambda ch: F.instr(letters, ch) - 1).alias("at")), battery))


def rejection_limits(tests: DataFrame, rate: float) -> dict[int, float]:
    """Largest p-value that rejects randomness, for each length class that has one.

    ``tests`` has ``length_class`` and ``p``. Benjamini-Hochberg on a histogram: a step
    of p-values rejects if its upper end is at most ``rate`` times the share of tokens
    up to it. There are at most 32 classes, as no text has 2 ** 32 characters.
    """
    step = F.floor(-F.log2(F.greatest("p", F.lit(LEAST_P))) * STEPS)
    cells = tests.groupBy("length_class", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    per_class = Window.partitionBy("length_class")
    upto = per_class.orderBy(F.desc("step"))
    limit = F.pow(F.lit(2.0), -F.col("step") / STEPS)
    rows = (cells.withColumn("share", F.sum("n").over(upto) / F.sum("n").over(per_class))
            .where(limit <= rate * F.col("share"))
            .groupBy("length_class").agg(F.max(limit).alias("limit")).collect())
    return {r["length_class"]: r["limit"] for r in rows}


def _spans(docs: DataFrame, kept: list[str], rate: float) -> DataFrame:
    """``row``, a struct of the ``kept`` columns, and ``spans`` for every input row."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_kind(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))

    known = []
    for kind, (name, pattern) in enumerate(KINDS.items()):
        spans = match_spans(text, pattern)
        if name == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2))
                             >= LEAST_ASSIGNED)
        known.append(of_kind(kind, spans))
    found = docs.select(F.struct(*kept).alias("row"), F.array_sort(F.concat(*known)).alias("known"),
                        match_spans(text, TOKEN).alias("encoded"))
    fresh = F.filter("encoded", lambda t: ~F.exists(
        "known", lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"])))
    tested = F.transform(fresh, lambda t: F.struct(
        t["start"].alias("start"), t["stop"].alias("stop"),
        F.floor(F.log2(t["stop"] - t["start"])).cast("int").alias("length_class"),
        randomness(t["match"]).alias("p")))
    found = materialize(found.select("row", "known", tested.alias("tested")), "secrets")

    limits = rejection_limits(found.select(F.inline("tested")), rate)
    # The limits stand in one literal map, so that they can be looked up inside arrays.
    table = F.create_map(*[F.lit(x) for pair in (limits or {-1: 0.0}).items() for x in pair])
    random = F.filter("tested", lambda t: t["p"] > F.coalesce(
        F.element_at(table, t["length_class"]), F.lit(0.0)))
    return found.select("row", F.array_sort(F.concat(
        "known", of_kind(len(KINDS), random))).alias("spans"))


def scan_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Places of secrets in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id`` and ``spans``, an array of ``(start, kind, stop)`` ordered by
    start and then kind, where kind is the position in :data:`KINDS` or, after those,
    that of random tokens. Places count code points and exclude ``stop``. Random tokens
    that overlap a known form are left out. Null and empty texts have no spans.
    ``rate`` is the false discovery rate of "this token is not random".
    """
    return _spans(docs, ["doc_id"], rate).select("row.doc_id", "spans")


def redact_secrets(docs: DataFrame, mark: str = "[redacted]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay.

    Overlapping secrets give one mark. Texts stay beside their spans, so rows with a null
    or repeated id are redacted like all others.
    """
    found = _spans(docs, docs.columns, rate=0.05).select("row.*", F.col("spans").alias("_spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def skip(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"), done["text"].alias("text"))
        ).otherwise(F.struct(span["stop"].alias("at"),
                             F.concat(done["text"], between, F.lit(mark)).alias("text")))

    redacted = F.aggregate("_spans", start, skip, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("_spans") > 0, redacted).otherwise(
        F.col("text"))).select(*docs.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known form and all spans as text."""
    names = F.array(*map(F.lit, [*KINDS, "random"]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    known = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
