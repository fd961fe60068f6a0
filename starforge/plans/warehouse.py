"""A lasting warehouse of all snapshots, whose keys mean the same in every one of them.

The published tables number aircraft, airlines and airports anew in each snapshot. Here
each registration, airline code and airport code gets a key when it is first loaded and
keeps it for good: keys live in a registry to which rows are only ever added. Facts are
stored per snapshot, and loading a snapshot again replaces its own facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.numbering import sequential_ids
from starforge.plans.star import airline_names, airport_attributes, clean_rows, complete_airports
from starforge.schemas import FLEET_TYPES
from starforge.session import materialize
from starforge.sources.publish import by_snapshot
from starforge.sources.tables import Inputs, only_snapshots

AIRCRAFT, AIRLINE, AIRPORT = "aircraft", "airline", "airport"
REGISTRY_SCHEMA = "dimension string, code string, key long"
#: The fact's code columns and their dimensions.
CODES = {"aircraft_registration": AIRCRAFT, "airline_iata": AIRLINE,
         "origin_airport": AIRPORT, "destination_airport": AIRPORT}
KEYS = {"aircraft_registration": "aircraft_key", "airline_iata": "airline_key",
        "origin_airport": "origin_airport_key", "destination_airport": "destination_airport_key"}
MEASURES = ("ingest_seq", "time", "heading", "altitude", "ground_speed", "onground", "latitude",
            "longitude")
FACT_SCHEMA = ("ingest_seq long, time long, heading int, altitude int, ground_speed int, onground int, "
               "latitude double, longitude double, aircraft_registration string, aircraft_key long, "
               "airline_iata string, airline_key long, origin_airport string, origin_airport_key long, "
               "destination_airport string, destination_airport_key long, snapshot_id string")


class Warehouse:
    """Facts, the key registry and the three dimensions below ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def registry(self) -> DataFrame:
        """``dimension, code, key`` of every code loaded so far."""
        return self._read("registry", REGISTRY_SCHEMA)

    def flights(self) -> DataFrame:
        """One row per clean flight and snapshot, with its codes and their keys."""
        columns = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
        return self._read("flights", FACT_SCHEMA).where("ingest_seq is not null").select(
            columns[0], columns[-1], *columns[1:-1])

    def dimension(self, name: str) -> DataFrame:
        """The dimension ``aircraft``, ``airline`` or ``airport`` as of the last load."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def add_keys(self, codes: DataFrame) -> None:
        """Give keys to the codes (``dimension, code``) that have none yet."""
        known = self.registry()
        new = materialize(codes.distinct().join(known, ["dimension", "code"], "left_anti")
                          .withColumn("order", F.monotonically_increasing_id()), "new-codes")
        if new.isEmpty():
            return
        last = known.agg(F.max("key")).first()[0]
        start = 0 if last is None else last + 1
        (sequential_ids(new, [], "order").select("dimension", "code", (F.col("id") + start).alias("key"))
         .write.mode("append").parquet(f"{self.path}/registry"))

    def load(self, inputs: Inputs, labels: DataFrame | None = None, fleet: Sequence[str] = FLEET_TYPES
             ) -> None:
        """Load whole snapshots, all of ``inputs`` or those in ``labels`` (``snapshot_id``).

        Snapshots may come in any order and again when more of their reports have landed.
        A stop leaves at most keys that no fact uses yet.
        """
        reports = inputs.reports if labels is None else only_snapshots(inputs.reports, labels)
        rows = materialize(clean_rows(reports, fleet).select(*MEASURES, *CODES, "snapshot_id"), "clean")
        airports = airport_attributes(complete_airports(inputs.airports), "code")
        used = rows.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("code"))
                                               for c, d in CODES.items()])).alias("c")).select("c.*").distinct()
        located = used.where(F.col("dimension") == AIRPORT).join(airports.select("code"), "code", "left_semi")
        self.add_keys(used.where((F.col("dimension") != AIRPORT) & F.col("code").isNotNull())
                      .unionByName(located))

        keys = self.registry()
        facts = rows
        for column, dimension in CODES.items():
            of = keys.where(F.col("dimension") == dimension)
            if dimension == AIRPORT:  # a code can lose its complete lookup row, but not its key
                of = of.join(airports.select("code"), "code", "left_semi")
            facts = facts.join(of.select(F.col("code").alias(column), F.col("key").alias(KEYS[column])),
                               column, "left")
        # A row without a number keeps the folder of a snapshot that has no flights (any more).
        landed = reports.select("snapshot_id").distinct()
        (by_snapshot(facts.unionByName(landed, allowMissingColumns=True), "ingest_seq")
         .select(*[c.split()[0] for c in FACT_SCHEMA.split(", ")])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_id").parquet(f"{self.path}/flights"))
        self.write_dimensions(inputs)

    def write_dimensions(self, inputs: Inputs) -> None:
        """Write the dimensions anew, with their keys and what the lookups say now."""
        def of(name: str, code: str) -> DataFrame:
            return self.registry().where(F.col("dimension") == name).select(
                F.col("key").alias(f"{name}_key"), F.col("code").alias(code))

        names = airline_names(inputs.airlines).select(F.col("iata_code").alias("airline_iata"), "airline_name")
        attributes = airport_attributes(complete_airports(inputs.airports))
        tables = {AIRCRAFT: of(AIRCRAFT, "aircraft_registration"),
                  AIRLINE: of(AIRLINE, "airline_iata").join(names, "airline_iata", "left"),
                  AIRPORT: of(AIRPORT, "airport_iata").join(attributes, "airport_iata", "left")}
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{self.path}/{name}")
