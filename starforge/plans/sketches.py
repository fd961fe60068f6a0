"""Approximate summaries for very long histories, and the zone range join.

Sketches are mergeable: the per-group sketches can be stored per day and
unioned later without touching the reports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import label_day

# log2 of the HLL sketch size: 2^14 slots, about 0.8% relative standard error.
# Small groups stay in the sketch's exact coupon mode, so counts up to a few
# thousand are exact.
HLL_LG_K = 14

# Shares are compared as integer parts per million.
SHARE_BASIS = 1_000_000

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_aircraft_sketches(clean: DataFrame) -> DataFrame:
    """One HLL sketch of registrations per (day, airline), for storage and
    later merging with ``hll_union_agg``."""
    return (clean.where(F.col("airline_iata").isNotNull())
            .withColumn("day", label_day("snapshot_id"))
            .groupBy("day", "airline_iata")
            # The sketch skips empty strings; a fixed prefix keeps an empty
            # registration countable and distinct values distinct.
            .agg(F.hll_sketch_agg(F.concat(F.lit("r:"), F.col("aircraft_registration")),
                                  HLL_LG_K).alias("sketch")))


def merge_aircraft_sketches(sketches: DataFrame, by: list[str] | tuple[str, ...] = ("airline_iata",)
                            ) -> DataFrame:
    """Estimated distinct aircraft per group over any set of stored daily
    sketches (for example a month of ``daily_aircraft_sketches``), merged with
    ``hll_union_agg`` without rereading reports."""
    return (sketches.groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("aircraft")))


SKETCH_SCHEMA = "airline_iata string, sketch binary, day date"


def store_daily_sketches(clean: DataFrame, path: str) -> None:
    """Write the sketches of the clean flights' days to ``path``, one folder per day.

    The flights must be all of their days. Days stored before are replaced, others stay.
    """
    (daily_aircraft_sketches(clean).select("airline_iata", "sketch", "day").repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Stored sketches, ``airline_iata, sketch, day``; filters on the day skip folders."""
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def aircraft_to_date(sketches: DataFrame) -> DataFrame:
    """Estimated distinct aircraft of each airline on each day and since the first day of
    ``sketches``, from the sketches alone."""
    so_far = Window.partitionBy("airline_iata").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.select(
        "day", "airline_iata", F.hll_sketch_estimate("sketch").cast("long").alias("aircraft"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("long").alias("aircraft_to_date"))


def approx_distinct_aircraft_daily(clean: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per airline and UTC day."""
    return daily_aircraft_sketches(clean).select(
        "day", "airline_iata", F.hll_sketch_estimate("sketch").cast("long").alias("aircraft"))


def approx_altitude_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of airborne altitude per type;
    both are altitudes that occur in the group."""
    airborne = clean.where((F.col("onground") == 0) & F.col("altitude").isNotNull())
    q = F.percentile_approx("altitude", [0.5, 0.9], QUANTILE_ACCURACY)
    return (airborne.groupBy("aircraft_code")
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
            .select("aircraft_code", "reports", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_top_origins(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins holding at least ``min_share`` of a day's clean reports.

    Counts per (day, origin) are aggregated map-side and the number of groups
    is bounded by airports times days, so the counts are exact and the
    threshold test needs no sketch.
    """
    rows = clean.where(F.col("origin_airport").isNotNull()).withColumn(
        "day", label_day("snapshot_id"))
    per_origin = rows.groupBy("day", "origin_airport").agg(F.count(F.lit(1)).alias("reports"))
    per_day = per_origin.groupBy("day").agg(F.sum("reports").alias("_day_total"))
    return (per_origin.join(per_day, on="day")
            # Integer arithmetic, so a count exactly at the threshold is kept.
            .where(F.col("reports") * F.lit(SHARE_BASIS)
                   >= F.col("_day_total") * F.lit(int(round(min_share * SHARE_BASIS))))
            .select("day", "origin_airport", "reports"))


# ------------------------------------------------------------------ zones ---

def zone_cells(zones: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Every grid cell a zone's box touches: ``zone_name, cy, cx`` plus the
    box. The cell count depends on the zones' area, not on the data."""
    cy = F.explode(F.sequence(F.floor(F.col("br_y") / cell_deg).cast("long"),
                              F.floor(F.col("tl_y") / cell_deg).cast("long")))
    cx = F.explode(F.sequence(F.floor(F.col("tl_x") / cell_deg).cast("long"),
                              F.floor(F.col("br_x") / cell_deg).cast("long")))
    valid = zones.where((F.col("br_y") <= F.col("tl_y")) & (F.col("tl_x") <= F.col("br_x")))
    return valid.select("*", cy.alias("cy")).select("*", cx.alias("cx"))


def zone_traffic(clean: DataFrame, zones: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Clean flights inside each named box per snapshot, edges included; a
    flight counts in every box that contains it.

    The containment test is a range join; it is run as an equi-join on grid
    cells followed by the exact box test, so each position meets only the few
    boxes overlapping its cell.
    """
    pts = (clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("snapshot_id", "latitude", "longitude",
                   F.floor(F.col("latitude") / cell_deg).cast("long").alias("cy"),
                   F.floor(F.col("longitude") / cell_deg).cast("long").alias("cx")))
    cells = zone_cells(zones, cell_deg)
    inside = ((F.col("latitude") >= F.col("br_y")) & (F.col("latitude") <= F.col("tl_y"))
              & (F.col("longitude") >= F.col("tl_x")) & (F.col("longitude") <= F.col("br_x")))
    return (pts.join(cells, on=["cy", "cx"], how="inner").where(inside)
            .groupBy("snapshot_id", "zone_name").agg(F.count(F.lit(1)).alias("flights")))
