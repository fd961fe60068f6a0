"""Nearest place on a sphere for any number of points.

Points and places are put on a unit sphere in space, where neither poles nor the 180th
meridian are special, and into cubic cells. A place within one cell width of a point lies
in the point's cell or one next to it, so places are listed under all 27 of these. A point
looks up the finest cells first; if its nearest place there could be beaten by one further
away, it goes on to the next width, of which the last spans the sphere.

Places are a small table. Points are neither shuffled nor compared with all places.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import EARTH_RADIUS_KM, haversine_km
from starforge.session import materialize

#: Cell widths on the unit sphere, from about 130 km to all of it.
WIDTHS = (0.02, 0.08, 0.4, 2.0)


def cell_indices(latitude: Column, longitude: Column, width: float) -> list[Column]:
    """The three indices of a point's cell, each below 1000."""
    phi, lam = F.radians(latitude), F.radians(longitude)
    return [F.floor((v + 1.0) / width).cast("long") + 1
            for v in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def cell_number(indices: list[Column]) -> Column:
    return (indices[0] * 1000 + indices[1]) * 1000 + indices[2]


def nearest_place(points: DataFrame, places: DataFrame, code: str) -> DataFrame:
    """Add ``distance_km`` and the column ``code`` of the nearest row of ``places``.

    Both tables have ``latitude`` and ``longitude`` in degrees, neither null nor NaN. Of
    places at the same distance the one with the smallest code is taken. Without any places
    both columns are null.
    """
    listed = None
    for level, width in enumerate(WIDTHS):
        own = cell_indices(F.col("latitude"), F.col("longitude"), width)
        around = F.array(*[cell_number([i + d for i, d in zip(own, step, strict=True)])
                           for step in itertools.product((-1, 0, 1), repeat=3)])
        part = places.select(F.lit(level).alias("_level"), F.explode(around).alias("_cell"),
                             F.struct("latitude", "longitude", F.col(code).alias("code")).alias("place"))
        listed = part if listed is None else listed.unionByName(part)
    cells = materialize(listed.groupBy("_level", "_cell").agg(F.collect_list("place").alias("_places")),
                        "place-cells")

    found = points.withColumn("_best", F.lit(None).cast("struct<km: double, code: string>"))
    for level, width in enumerate(WIDTHS):
        # Points that are done have no cell and find nothing more.
        cell = F.when(F.col("_best").isNull(), cell_number(
            cell_indices(F.col("latitude"), F.col("longitude"), width)))
        near = F.array_min(F.transform("_places", lambda p: F.struct(
            haversine_km(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"]).alias("km"),
            p["code"].alias("code"))))
        # A chord as long as the cell is wide, as a distance on the ground, with room for rounding.
        safe = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, width / 2)) * (1 - 1e-9)
        last = width == WIDTHS[-1]
        found = (found.withColumn("_cell", cell)
                 .join(cells.where(F.col("_level") == level).drop("_level"), "_cell", "left")
                 .withColumn("_near", near)
                 .withColumn("_best", F.coalesce("_best", F.when(F.lit(last) | (F.col("_near.km") <= safe),
                                                                 F.col("_near"))))
                 .drop("_cell", "_places", "_near"))
    return found.withColumns({code: F.col("_best.code"), "distance_km": F.col("_best.km")}).drop("_best")
