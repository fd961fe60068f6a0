"""Predict the destination of clean flights that report none.

The model is a back-off over frequency tables learned from clean flights that
do report a destination, most specific first:

1. ``flight``: the destination the same flight id reports most often in
   other rows (a flight keeps its destination across snapshots);
2. ``airline_origin``: the most frequent destination of the airline's
   flights from the same origin;
3. ``origin``: the most frequent destination from the origin;
4. ``airline``: the airline's most frequent destination.

Every table is a grouped count followed by a top-1 aggregation per key (ties
to the smallest code), so the model is learned with map-side partial
aggregation and applied with equi-joins; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = (
    ("flight", ("flight_id",)),
    ("airline_origin", ("airline_iata", "origin_airport")),
    ("origin", ("origin_airport",)),
    ("airline", ("airline_iata",)),
)


def top_destination(known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the two most frequent destinations with their counts and shares,
    best first: the second stands in where the first is the flight's own origin."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    counts = (known.where(present)
              .groupBy(*key, "destination_airport").agg(F.count(F.lit(1)).alias("_n")))
    return (counts.groupBy(*key)
            .agg(F.slice(F.sort_array(F.collect_list(F.struct(
                    (-F.col("_n")).alias("neg"), F.col("destination_airport").alias("d")))), 1, 2)
                 .alias("_best"), F.sum("_n").alias("_total"))
            .select(*key, F.transform("_best", lambda b: F.struct(
                b["d"].alias("predicted"), (-b["neg"]).alias("support"),
                (-b["neg"] / F.col("_total")).alias("confidence"))).alias("best")))


def fit_and_predict(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """Predict ``destination_airport`` for the rows of ``unknown`` from the
    rows of ``known``. Returns the rows of ``unknown`` with
    ``predicted_destination``, ``method``, ``support`` and ``confidence``
    (all null when no table knows the row's keys)."""
    out = unknown
    for name, key in BACKOFF:
        table = top_destination(known, key).select(*key, F.col("best").alias("_best"))
        elsewhere = F.get(F.filter("_best", lambda b: ~b["predicted"].eqNullSafe(
            F.col("origin_airport"))), F.lit(0))
        out = (out.join(table, on=list(key), how="left")
               .withColumn(f"_{name}", F.when(elsewhere.isNotNull(), F.struct(
                   F.lit(name).alias("method"), elsewhere["predicted"].alias("predicted"),
                   elsewhere["support"].alias("support"),
                   elsewhere["confidence"].alias("confidence")))).drop("_best"))
    choice = F.coalesce(*[F.col(f"_{name}") for name, _ in BACKOFF])
    return (out.withColumn("_choice", choice)
            .drop(*[f"_{name}" for name, _ in BACKOFF])
            .withColumn("predicted_destination", F.col("_choice.predicted"))
            .withColumn("method", F.col("_choice.method"))
            .withColumn("support", F.col("_choice.support"))
            .withColumn("confidence", F.col("_choice.confidence"))
            .drop("_choice"))


def impute_missing_destination(clean: DataFrame) -> DataFrame:
    """Clean flights without a destination, with the predicted one."""
    known = clean.where(F.col("destination_airport").isNotNull())
    unknown = clean.where(F.col("destination_airport").isNull())
    return fit_and_predict(known, unknown).select(
        "snapshot_id", "id", "flight_id", "airline_iata", "origin_airport",
        "predicted_destination", "method", "support", "confidence")
