"""From raw documents to a training mix.

Five stages run in order, each on all that the one before it kept: bad documents go, one
document of each group of near duplicates stays, documents that hold benchmark passages
go, secrets are redacted, and the sources are mixed to their target weights. Every stage
but the last returns the columns of ``documents``; the last repeats documents as the mix
asks. Results are written between stages, so a lost executor costs no earlier stage.

Rows with a null text count as empty, and an empty table stays empty. Rows with a null id
are documents of their own: they are scored, redacted and mixed, but not compared with
others or with the benchmark. Rows that share an id are one document, of which one row
stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontaminate import find_contamination
from starforge.llm.mixing import mix_sources, repeat_documents
from starforge.llm.ngram_join import similar_groups
from starforge.llm.quality import THRESHOLD, quality_score, train_on_labels
from starforge.llm.secret_scan import redact_secrets
from starforge.llm.text import read_table
from starforge.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    ranker = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), ranker) >= THRESHOLD)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that share an id, keep the one with the last text in code point order.

    Rows with a null id all stay. Texts move only if an id is repeated.
    """
    shared = materialize(docs.where("doc_id is not null").groupBy("doc_id").count()
                         .where("count > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs
    others = ["text", *(c for c in docs.columns if c not in ("doc_id", "text"))]
    merged = (docs.join(shared, "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.max(F.struct(*others)).alias("row")).select("doc_id", "row.*"))
    return materialize(docs.join(shared, "doc_id", "left_anti").unionByName(merged), "distinct-ids")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per id and drop near duplicates of a document with a smaller id."""
    docs = one_row_per_id(docs)
    repeats = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark and count the characters anew."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that each source has its target number of words.

    Rows are numbered first, as ids may be null; the numbers are written, so that they stay
    the same however often the rows are read.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    return repeat_documents(rows, mix_sources(rows, row_key="_row"), "_row").select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "stage")
    return docs
