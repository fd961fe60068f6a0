"""Paths of flights as GeoJSON, for drawing them on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One GeoJSON feature, as a Spark schema.
FEATURE = ("type string, properties struct<flight_id: string>, "
           "geometry struct<type: string, coordinates: array<array<array<double>>>>")


def flight_paths(clean: DataFrame) -> DataFrame:
    """``flight_id, path``: the lines that join each flight's positions in order of time.

    Points are [longitude, latitude]. A path has one line, and one more for each crossing of
    the 180th meridian: between neighbours more than 180 degrees of longitude apart a flight
    took the shorter way, so its line ends on the meridian and goes on from the other side.
    Flights with fewer than two usable positions have no path.
    """
    by_time = Window.partitionBy("flight_id").orderBy("time", "ingest_seq")
    usable = clean.where("flight_id IS NOT NULL AND time IS NOT NULL "
                         "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    here = F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    points = (usable.select("flight_id", "time", "ingest_seq", here.alias("at"))
              .withColumns({"nth": F.row_number().over(by_time), "before": F.lag("at").over(by_time),
                            "after": F.lead("at").over(by_time)}))

    def crosses(a: str, b: str):
        return F.coalesce(F.abs(F.col(f"{a}.x") - F.col(f"{b}.x")) > 180, F.lit(False))

    def meridian(a: str, b: str, side: str):
        """The point on the meridian between a and b, as seen from the side of one of them."""
        to_go, gone = 180 - F.abs(f"{a}.x"), 180 - F.abs(f"{b}.x")
        share = F.when(to_go + gone > 0, to_go / (to_go + gone)).otherwise(0.0)
        return F.array(F.signum(f"{side}.x") * 180,
                       F.col(f"{a}.y") + share * (F.col(f"{b}.y") - F.col(f"{a}.y")))

    none = F.array().cast("array<array<double>>")
    part = F.concat(F.when(crosses("before", "at"), F.array(meridian("before", "at", "at"))).otherwise(none),
                    F.array(F.array("at.x", "at.y")),
                    F.when(crosses("at", "after"), F.array(meridian("at", "after", "at"))).otherwise(none))
    line = F.sum(crosses("before", "at").cast("int")).over(by_time)
    # All steps group by flight, so one shuffle serves them.
    lines = (points.select("flight_id", "nth", line.alias("line"), part.alias("part"))
             .groupBy("flight_id", "line")
             .agg(F.array_sort(F.collect_list(F.struct("nth", "part"))).alias("parts")))
    return (lines.groupBy("flight_id")
            .agg(F.array_sort(F.collect_list(F.struct("line", F.flatten("parts.part").alias("points"))))
                 .alias("lines"), F.sum(F.size("parts")).alias("n"))
            .where("n > 1").select("flight_id", F.col("lines.points").alias("path")))


def write_geojson(paths: DataFrame, out: str) -> None:
    """Write paths to the new folder ``out``: one GeoJSON feature for each flight and line."""
    feature = F.struct(F.lit("MultiLineString").alias("type"), F.col("path").alias("coordinates"))
    (paths.select(F.lit("Feature").alias("type"), F.struct("flight_id").alias("properties"),
                  feature.alias("geometry")).write.json(out))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """``flight_id, path`` of each feature in a folder that ``write_geojson`` wrote."""
    return spark.read.schema(FEATURE).option("mode", "FAILFAST").json(path).select(
        "properties.flight_id", F.col("geometry.coordinates").alias("path"))
