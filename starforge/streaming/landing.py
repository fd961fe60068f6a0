"""Exactly-once landing of streamed reports.

Every micro-batch appends the reports it brings that no earlier batch landed
(one row per ``ingest_seq``) to a Parquet table partitioned by batch id, with
files in the order of ``snapshot_id``. The table is the stream's memory of what it has
seen: the check reads only snapshots between the first and last one of the batch, and
only rows of earlier batches, so re-running a batch after a failure finds the
same new rows and overwrites its own partition. Nothing is kept in executor
memory between batches, and state grows on the shared file system, not in a
state store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schemas import REPORT_SCHEMA
from starforge.sources.publish import ROWS_PER_FILE

BATCH_COL = "_batch"


def one_file_pattern(path: str) -> str:
    """A glob matching exactly ``path``: file stream sources need a folder or
    a pattern, so a single-file table is addressed as a one-entry pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Landed report files as a stream with the declared schema, oldest
    files first."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """All landed reports (with their batch id), or an empty frame before the
    first batch."""
    schema = T.StructType(list(REPORT_SCHEMA.fields) + [T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA).withColumn(
            BATCH_COL, F.lit(None).cast("long"))


def land_new_reports(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Append the reports of ``batch`` not landed by an earlier batch and
    return them (read back from the table)."""
    spark = batch.sparkSession
    if batch_id > 0:
        low, high = batch.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        earlier = (read_landed(spark, table)
                   .where((F.col(BATCH_COL) < batch_id) & F.col("snapshot_id").between(F.lit(low), F.lit(high))))
        batch = batch.join(earlier, on=["snapshot_id", "ingest_seq"], how="left_anti")
    # One shuffle serves the search for repeats and the order of the files.
    keys = ["snapshot_id", "_part"]
    new = (batch.withColumn("_part", F.floor(F.col("ingest_seq") / ROWS_PER_FILE)).repartition(*keys)
           .dropDuplicates([*keys, "ingest_seq"]).drop("_part").sortWithinPartitions("snapshot_id"))
    folder = f"{table}/{BATCH_COL}={batch_id}"
    new.write.mode("overwrite").parquet(folder)
    return spark.read.schema(REPORT_SCHEMA).parquet(folder)


def landed_reports(spark: SparkSession, table: str) -> DataFrame:
    """The landed reports without the batch column, in the declared schema."""
    return read_landed(spark, table).select(*REPORT_SCHEMA.fieldNames())
