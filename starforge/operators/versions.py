"""Tables that are replaced as a whole, one committed version at a time.

Every version is written to a folder of its own and then named in a small commit table.
Readers take the newest committed version, so a stop during a write leaves the table as it
was. Old versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version long, folder string"


@dataclass
class VersionedTable:
    """A table with schema ``schema`` stored in versions below ``path``."""

    spark: SparkSession
    path: str
    schema: T.StructType | str

    def newest(self, below: int | None = None) -> tuple[int, str] | None:
        """Number and folder of the newest committed version, or of the newest
        one below ``below``."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException:
            return None
        if below is not None:
            commits = commits.where(F.col("version") < below)
        row = commits.agg(F.max(F.struct("version", "folder")).alias("last")).first()
        return tuple(row["last"]) if row["last"] else None

    def read(self, below: int | None = None) -> DataFrame:
        """The rows of that version; none before the first."""
        last = self.newest(below)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{last[1]}")

    def write(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, which nobody reads until it is committed."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def commit(self, folder: str, version: int | None = None) -> None:
        """Make a written folder the table's ``version`` (by default the next one)."""
        if version is None:
            last = self.newest()
            version = last[0] + 1 if last else 0
        (self.spark.createDataFrame([(version, folder)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/commits"))
