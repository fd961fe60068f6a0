"""Aircraft and airports on the map: where grounded aircraft stand, when airborne ones arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import haversine_km
from starforge.operators.nearest import nearest_place
from starforge.plans.star import complete_airports

KMH_PER_KNOT = 1.852


def positioned(clean: DataFrame) -> DataFrame:
    """Clean flights with usable coordinates."""
    return clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & ~F.isnan("latitude") & ~F.isnan("longitude"))


def locate_grounded_aircraft(clean: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """The airport nearest to each report from the ground, however far away, and whether
    the report names it as ``origin`` or else as ``destination``."""
    grounded = positioned(clean).where("onground = 1").select(
        "ingest_seq", "snapshot_id", "flight_id", "latitude", "longitude", "origin_airport",
        "destination_airport")
    places = complete_airports(airport_lookup).select(
        F.col("iata").alias("airport_iata"), "latitude", "longitude")
    role = (F.when(F.col("airport_iata") == F.col("origin_airport"), "origin")
            .when(F.col("airport_iata") == F.col("destination_airport"), "destination"))
    return (nearest_place(grounded, places, "airport_iata").where("airport_iata is not null")
            .select("ingest_seq", "snapshot_id", "flight_id", "airport_iata", "distance_km",
                    role.alias("reported_as")))


def arrival_estimates(clean: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """For each airborne report on its way to a known airport: the distance left, the
    seconds it takes at the present speed, and when that is."""
    airports = complete_airports(airport_lookup).select(
        F.col("iata").alias("destination_airport"), F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"))
    flying = positioned(clean).where("onground = 0 and ground_speed > 0 and time is not null")
    left = haversine_km("latitude", "longitude", "to_latitude", "to_longitude")
    seconds = F.col("remaining_km") * 3600 / (F.col("ground_speed") * KMH_PER_KNOT)
    return (flying.join(airports, "destination_airport").withColumn("remaining_km", left)
            .withColumn("remaining_s", seconds)
            .select("ingest_seq", "snapshot_id", "flight_id", "destination_airport", "remaining_km",
                    "remaining_s", F.timestamp_seconds(F.col("time") + F.round("remaining_s").cast("long"))
                    .alias("eta")))
