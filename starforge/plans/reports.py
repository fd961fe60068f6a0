"""Operational reports over the clean flights and the landed reports.

All of them are aggregations whose partial step runs map-side, so hot keys
(a dominant airline, a hub airport) collapse before the shuffle. Per-flight
sequences (tracks, transitions, distances) use windows partitioned by flight,
whose size is bounded by one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (
    haversine_km,
    label_day,
    label_epoch_seconds,
    seconds_to_label,
)
from starforge.operators.rows import first_n_per_group
from starforge.schemas import FLEET_TYPES, SNAPSHOT_INTERVAL_MINUTES

SLOT_SECONDS = SNAPSHOT_INTERVAL_MINUTES * 60


def _count() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------- per snapshot -------

def flights_per_airline(clean: DataFrame, airlines: DataFrame) -> DataFrame:
    """Clean flights per airline and snapshot, with the name the airline
    dimension gives the code in that snapshot."""
    counts = (clean.where(F.col("airline_iata").isNotNull())
              .groupBy("snapshot_id", "airline_iata").agg(_count().alias("flights")))
    names = airlines.select("snapshot_id", "airline_iata", "airline_name")
    return (counts.join(names, on=["snapshot_id", "airline_iata"], how="left")
            .select("snapshot_id", "airline_iata", "airline_name", "flights"))


def ground_share(clean: DataFrame) -> DataFrame:
    """Clean flights per snapshot on the ground, airborne or of unknown state."""
    return (clean.groupBy("snapshot_id")
            .agg(_count().alias("flights"),
                 F.count_if(F.col("onground") == 1).alias("on_ground"),
                 F.count_if(F.col("onground") == 0).alias("airborne"))
            .withColumn("unknown", F.col("flights") - F.col("on_ground") - F.col("airborne"))
            .withColumn("share_on_ground", F.col("on_ground") / F.col("flights"))
            .select("snapshot_id", "flights", "on_ground", "airborne", "unknown",
                    "share_on_ground"))


def detail_coverage(clean: DataFrame) -> DataFrame:
    """Share of clean flights per snapshot whose detail gave a model."""
    return (clean.groupBy("snapshot_id")
            .agg(_count().alias("flights"),
                 F.count("aircraft_model").alias("with_model"))
            .withColumn("share", F.col("with_model") / F.col("flights")))


def snapshot_staleness(clean: DataFrame, stale_after_s: int = 900) -> DataFrame:
    """Age of position fixes relative to their snapshot time."""
    lag = label_epoch_seconds("snapshot_id") - F.col("time")
    return (clean.where(F.col("time").isNotNull()).withColumn("_lag", lag)
            .groupBy("snapshot_id")
            .agg(_count().alias("with_time"), F.max("_lag").alias("max_lag_s"),
                 F.count_if(F.col("_lag") > stale_after_s).alias("stale"),
                 F.count_if(F.col("_lag") < 0).alias("future")))


def count_flights(reports: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """What the feed returned per requested type and snapshot, before any
    dedup by flight (exact repeated rows count once)."""
    rows = (reports.where(F.col("aircraft_code").isin(list(fleet)))
            .select("ingest_seq", "snapshot_id", "aircraft_code").distinct())
    return rows.groupBy("snapshot_id", "aircraft_code").agg(_count().alias("flights"))


def late_landings(reports: DataFrame, due_after_s: int = SLOT_SECONDS) -> DataFrame:
    """When each snapshot's reports landed, and whether they landed after the
    next run was due."""
    rows = reports.select("ingest_seq", "snapshot_id", "received_at").distinct()
    out = (rows.groupBy("snapshot_id")
           .agg(_count().alias("reports"), F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at")))
    micros = F.unix_micros("first_received_at") - label_epoch_seconds("snapshot_id") * 1_000_000
    delay = F.floor(micros / F.lit(1_000_000)).cast("long")
    return (out.withColumn("delay_s", delay)
            .withColumn("late", F.col("delay_s") > due_after_s))


def missing_snapshots(reports: DataFrame, interval_minutes: int = SNAPSHOT_INTERVAL_MINUTES
                      ) -> DataFrame:
    """Scheduled runs between the first and last landed snapshot that left no
    report. The schedule is generated by Spark from the two bounds, and the
    landed labels are removed with an anti join."""
    labels = reports.select("snapshot_id").distinct()
    step = interval_minutes * 60
    bounds = labels.agg(F.min(label_epoch_seconds("snapshot_id")).alias("lo"),
                        F.max(label_epoch_seconds("snapshot_id")).alias("hi"))
    slots = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(step).cast("long"))).alias("t"))
    sched = slots.select(
        seconds_to_label("t").alias("snapshot_id"),
        F.timestamp_seconds("t").alias("snapshot_time"))
    return sched.join(labels, on="snapshot_id", how="left_anti")


# -------------------------------------------------------------- daily -------

def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", label_day("snapshot_id"))


def busiest_airports_daily(clean: DataFrame, top: int = 10) -> DataFrame:
    """Top airports of each UTC day by distinct departing plus arriving
    flights, with ties at the boundary kept."""
    c = _with_day(clean)
    dep = (c.where(F.col("origin_airport").isNotNull())
           .groupBy("day", F.col("origin_airport").alias("airport_iata"))
           .agg(F.count_distinct("flight_id").alias("departures")))
    arr = (c.where(F.col("destination_airport").isNotNull())
           .groupBy("day", F.col("destination_airport").alias("airport_iata"))
           .agg(F.count_distinct("flight_id").alias("arrivals")))
    both = (dep.join(arr, on=["day", "airport_iata"], how="full")
            .select("day", "airport_iata",
                    F.coalesce("departures", F.lit(0)).alias("departures"),
                    F.coalesce("arrivals", F.lit(0)).alias("arrivals"))
            .withColumn("total", F.col("departures") + F.col("arrivals")))
    w = Window.partitionBy("day").orderBy(F.col("total").desc())
    return (both.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


def route_counts_daily(clean: DataFrame) -> DataFrame:
    """Distinct flights per directed route and UTC day."""
    return (_with_day(clean)
            .where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
            .groupBy("day", "origin_airport", "destination_airport")
            .agg(F.count_distinct("flight_id").alias("flights")))


def airline_daily_rollup(clean: DataFrame) -> DataFrame:
    """Distinct flights and aircraft per airline and day, per day and overall,
    in one result; totals are distinct counts, not sums."""
    c = _with_day(clean.where(F.col("airline_iata").isNotNull()))
    g = F.grouping_id("day", "airline_iata")
    return (c.rollup("day", "airline_iata")
            .agg(F.count_distinct("flight_id").alias("flights"),
                 F.count_distinct("aircraft_registration").alias("aircraft"),
                 g.alias("_g"))
            .select(F.when(F.col("_g") == 0, "airline_day").when(F.col("_g") == 1, "day")
                    .otherwise("all").alias("level"),
                    "day", "airline_iata", "flights", "aircraft"))


def aircraft_utilization(clean: DataFrame) -> DataFrame:
    """Flights flown and half-hour slots seen airborne per aircraft and day."""
    airborne = F.when(F.col("onground") == 0, F.col("snapshot_id"))
    return (_with_day(clean).groupBy("aircraft_registration", "day")
            .agg(F.count_distinct("flight_id").alias("flights"),
                 F.count_distinct(airborne).alias("airborne_snapshots"))
            .withColumn("airborne_minutes",
                        F.col("airborne_snapshots") * SNAPSHOT_INTERVAL_MINUTES))


# ----------------------------------------------------------- whole period ---

def fleet_mix(clean: DataFrame) -> DataFrame:
    """Distinct aircraft and flights per airline and type over the period."""
    return (clean.where(F.col("airline_iata").isNotNull())
            .groupBy("airline_iata", "aircraft_code")
            .agg(F.count_distinct("aircraft_registration").alias("aircraft"),
                 F.count_distinct("flight_id").alias("flights")))


def _airborne_altitudes(clean: DataFrame) -> DataFrame:
    return clean.where((F.col("onground") == 0) & F.col("altitude").isNotNull())


def altitude_by_type(clean: DataFrame) -> DataFrame:
    """Altitude statistics of airborne clean reports per type."""
    return (_airborne_altitudes(clean).groupBy("aircraft_code")
            .agg(_count().alias("reports"), F.min("altitude").alias("min_altitude"),
                 F.max("altitude").alias("max_altitude"),
                 F.avg("altitude").alias("avg_altitude")))


def top_routes_per_airline(clean: DataFrame, top: int = 3) -> DataFrame:
    """Each airline's busiest routes by distinct flights."""
    routes = (clean.where(F.col("airline_iata").isNotNull() & F.col("origin_airport").isNotNull()
                          & F.col("destination_airport").isNotNull())
              .groupBy("airline_iata", "origin_airport", "destination_airport")
              .agg(F.count_distinct("flight_id").alias("flights")))
    ranked = first_n_per_group(routes, ["airline_iata"],
                               [F.col("flights").desc(), "origin_airport", "destination_airport"],
                               top)
    return ranked.select("airline_iata", F.col("rank").cast("int").alias("rank"),
                         "origin_airport", "destination_airport", "flights")


def latest_position_per_aircraft(clean: DataFrame) -> DataFrame:
    """Last known position of every aircraft: largest time (null times rank
    lowest), then later snapshot, then higher ingest_seq. One aggregate with a
    struct ordering key, so partial aggregation keeps one row per aircraft in
    each task before the shuffle."""
    order = F.struct(F.col("time").isNotNull().alias("has_time"),
                     F.coalesce("time", F.lit(0)).alias("t"), F.col("snapshot_id").alias("s"),
                     F.col("ingest_seq").alias("q"))
    payload = F.struct("snapshot_id", "flight_id", "latitude", "longitude", "altitude",
                       "onground", "time")
    best = (clean.groupBy("aircraft_registration")
            .agg(F.max_by(payload, order).alias("_p")))
    return best.select("aircraft_registration", "_p.*")


def aircraft_model_backfill(clean: DataFrame) -> DataFrame:
    """One model per aircraft: its most frequent non-null model over all
    clean rows (ties to the smallest text), to fill flights without one."""
    rows = clean.groupBy("aircraft_registration").agg(_count().alias("rows"))
    per_model = (clean.where(F.col("aircraft_model").isNotNull())
                 .groupBy("aircraft_registration", "aircraft_model")
                 .agg(_count().alias("model_rows")))
    best = (per_model.groupBy("aircraft_registration")
            .agg(F.min(F.struct((-F.col("model_rows")).alias("neg"),
                                F.col("aircraft_model").alias("m"))).alias("_b"))
            .select("aircraft_registration", F.col("_b.m").alias("aircraft_model"),
                    (-F.col("_b.neg")).alias("model_rows")))
    return (rows.join(best, on="aircraft_registration", how="left")
            .select("aircraft_registration", "aircraft_model",
                    F.coalesce("model_rows", F.lit(0)).cast("long").alias("model_rows"),
                    "rows"))


def duplicate_registrations(clean: DataFrame) -> DataFrame:
    """Registrations carried by two or more clean flights of one snapshot,
    with the sorted flight ids."""
    return (clean.groupBy("snapshot_id", "aircraft_registration")
            .agg(_count().alias("flights"),
                 F.sort_array(F.collect_list("flight_id")).alias("flight_ids"))
            .where(F.col("flights") >= 2))


def aircraft_type_conflicts(clean: DataFrame) -> DataFrame:
    """Aircraft seen under more than one type code over the period. The set
    of codes per aircraft is bounded by the requested type list."""
    return (clean.groupBy("aircraft_registration")
            .agg(F.sort_array(F.collect_set("aircraft_code")).alias("codes"))
            .withColumn("n", F.size("codes").cast("int"))
            .where(F.col("n") >= 2))


def unknown_codes(clean: DataFrame, airline_lookup: DataFrame, airport_lookup: DataFrame,
                  complete_airports: DataFrame) -> DataFrame:
    """Airline and airport codes used by clean flights that the lookups cannot
    resolve, with the number of clean flight rows using them."""
    known_airlines = airline_lookup.where(F.col("iata_code").isNotNull()).select(
        F.col("iata_code").alias("code")).distinct()
    airlines = (clean.where(F.col("airline_iata").isNotNull())
                .groupBy(F.col("airline_iata").alias("code")).agg(_count().alias("flights"))
                .join(known_airlines, on="code", how="left_anti")
                .select(F.lit("airline").alias("kind"), "code", F.lit("absent").alias("reason"),
                        "flights"))
    used = (clean.select("snapshot_id", "id",
                         F.explode(F.array_distinct(F.array_compact(
                             F.array("origin_airport", "destination_airport")))).alias("code")))
    per_code = used.groupBy("code").agg(_count().alias("flights"))
    complete = complete_airports.select(F.col("iata").alias("code"))
    any_row = airport_lookup.where(F.col("iata").isNotNull()).select(
        F.col("iata").alias("code"), F.lit(True).alias("_listed")).distinct()
    airports = (per_code.join(complete, on="code", how="left_anti")
                .join(any_row, on="code", how="left")
                .select(F.lit("airport").alias("kind"), "code",
                        F.when(F.col("_listed"), "incomplete").otherwise("absent").alias("reason"),
                        "flights"))
    return airlines.unionByName(airports)


def lookup_code_conflicts(airline_lookup: DataFrame, airport_lookup: DataFrame,
                          complete_airports: DataFrame) -> DataFrame:
    """Codes on several lookup rows, with the row the dimensions use."""
    airlines = (airline_lookup.where(F.col("iata_code").isNotNull())
                .groupBy(F.col("iata_code").alias("code"))
                .agg(_count().alias("rows"), F.min("lookup_seq").alias("chosen_seq"))
                .where(F.col("rows") >= 2)
                .select(F.lit("airline_codes").alias("table_name"), "code", "rows", "chosen_seq"))
    chosen = complete_airports.select(F.col("iata").alias("code"),
                                      F.col("lookup_seq").alias("chosen_seq"))
    airports = (airport_lookup.where(F.col("iata").isNotNull())
                .groupBy(F.col("iata").alias("code")).agg(_count().alias("rows"))
                .where(F.col("rows") >= 2)
                .join(chosen, on="code", how="left")
                .select(F.lit("airport_codes").alias("table_name"), "code", "rows", "chosen_seq"))
    return airlines.unionByName(airports)


# ------------------------------------------------------- per flight ---------

def flight_tracks(clean: DataFrame) -> DataFrame:
    """Runs of consecutive half-hourly snapshots per flight (gaps and islands:
    slot minus position is constant within a run)."""
    slot = F.floor(label_epoch_seconds("snapshot_id") / SLOT_SECONDS).cast("long")
    by_flight = Window.partitionBy("flight_id").orderBy("_slot")
    rows = (clean.withColumn("_slot", slot)
            .withColumn("_island", F.col("_slot") - F.row_number().over(by_flight)))
    tracks = (rows.groupBy("flight_id", "_island")
              .agg(F.min("_slot").alias("_start"),
                   F.min_by("snapshot_id", "_slot").alias("first_snapshot"),
                   F.max_by("snapshot_id", "_slot").alias("last_snapshot"),
                   _count().alias("snapshots"),
                   F.min(F.when(F.col("origin_airport").isNotNull(),
                                F.struct("_slot", "origin_airport"))).alias("_o"),
                   F.max(F.when(F.col("destination_airport").isNotNull(),
                                F.struct("_slot", "destination_airport"))).alias("_d")))
    number = Window.partitionBy("flight_id").orderBy("_start")
    return tracks.select("flight_id", F.row_number().over(number).cast("int").alias("track_no"),
                         "first_snapshot", "last_snapshot", "snapshots",
                         F.col("_o.origin_airport").alias("origin_airport"),
                         F.col("_d.destination_airport").alias("destination_airport"))


def track_distance(clean: DataFrame) -> DataFrame:
    """Great-circle distance covered by each flight between successive clean
    positions in snapshot order."""
    pts = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    w = Window.partitionBy("flight_id").orderBy("snapshot_id", "ingest_seq")
    legs = pts.withColumns({"_plat": F.lag("latitude").over(w), "_plon": F.lag("longitude").over(w)})
    step = F.when(F.col("_plat").isNotNull(),
                  haversine_km("_plat", "_plon", "latitude", "longitude")).otherwise(0.0)
    return (legs.groupBy("flight_id")
            .agg(_count().alias("points"), F.sum(step).alias("distance_km")))


def onground_transitions(clean: DataFrame) -> DataFrame:
    """Take-offs (on ground, then airborne) and landings (airborne, then on
    ground) between a flight's successive snapshots."""
    rows = clean.where(F.col("onground").isin(0, 1))
    w = Window.partitionBy("flight_id").orderBy("snapshot_id", "ingest_seq")
    prev = F.lag("onground").over(w)
    return (rows.withColumn("_prev", prev)
            .select("flight_id", "snapshot_id",
                    F.when((F.col("_prev") == 1) & (F.col("onground") == 0), "takeoff")
                    .when((F.col("_prev") == 0) & (F.col("onground") == 1), "landing")
                    .alias("event"))
            .where(F.col("event").isNotNull()))


def position_jumps(clean: DataFrame, max_kmh: float = 1200.0) -> DataFrame:
    """Successive fixes of one flight implying a speed above ``max_kmh``."""
    pts = clean.where(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())
    w = Window.partitionBy("flight_id").orderBy("time", "snapshot_id", "ingest_seq")
    legs = pts.withColumns({"_pt": F.lag("time").over(w), "_plat": F.lag("latitude").over(w),
                            "_plon": F.lag("longitude").over(w)})
    legs = (legs.where(F.col("_pt").isNotNull() & (F.col("time") > F.col("_pt")))
            .withColumn("km", haversine_km("_plat", "_plon", "latitude", "longitude"))
            .withColumn("seconds", (F.col("time") - F.col("_pt")).cast("long"))
            .withColumn("kmh", F.col("km") / (F.col("seconds") / F.lit(3600.0))))
    return (legs.where(F.col("kmh") > max_kmh)
            .select("ingest_seq", "flight_id", "snapshot_id", "km", "seconds", "kmh"))


def snapshot_diff(clean: DataFrame, reports: DataFrame,
                  interval_minutes: int = SNAPSHOT_INTERVAL_MINUTES) -> DataFrame:
    """Flights that appear, continue or disappear from the scheduled previous
    snapshot (the label one interval earlier) to each landed snapshot."""
    step = interval_minutes * 60
    labels = reports.select("snapshot_id").distinct()
    flights = clean.select("snapshot_id", "flight_id").distinct()
    previous = flights.select(
        seconds_to_label(label_epoch_seconds("snapshot_id") + step).alias("snapshot_id"),
        "flight_id", F.lit(True).alias("_in_prev"))
    current = flights.withColumn("_in_cur", F.lit(True))
    both = current.join(previous, on=["snapshot_id", "flight_id"], how="full")
    counts = (both.groupBy("snapshot_id")
              .agg(F.count_if(F.col("_in_cur") & F.col("_in_prev").isNull()).alias("appeared"),
                   F.count_if(F.col("_in_cur") & F.col("_in_prev")).alias("continued"),
                   F.count_if(F.col("_in_cur").isNull() & F.col("_in_prev")).alias("disappeared")))
    # The earliest label is one scalar; every later landed snapshot gets a row.
    first_label = labels.agg(F.min("snapshot_id")).first()[0]
    wanted = labels.where(F.col("snapshot_id") > F.lit(first_label)) if first_label is not None \
        else labels
    return (wanted.join(counts, on="snapshot_id", how="left")
            .select("snapshot_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("appeared", "continued", "disappeared")]))


def aircraft_rotations(clean: DataFrame) -> DataFrame:
    """Each flight of an aircraft with the one that follows it: the minutes between them
    (negative if they overlap) and whether the aircraft left from where it had arrived.

    Flights are told apart by aircraft and flight id and ordered by their first snapshot.
    """
    def known(column: str, at) -> Column:
        return at(F.when(F.col(column).isNotNull(), F.struct("snapshot_id", column)))[column].alias(column)

    flights = (clean.where("aircraft_registration is not null and aircraft_registration != ''")
               .groupBy("aircraft_registration", "flight_id")
               .agg(F.min("snapshot_id").alias("first"), F.max("snapshot_id").alias("last"),
                    known("origin_airport", F.min), known("destination_airport", F.max)))
    following = Window.partitionBy("aircraft_registration").orderBy("first", "flight_id")
    after = {c: F.lead(c).over(following) for c in ("flight_id", "origin_airport", "first")}
    gap = label_epoch_seconds("next_first") - label_epoch_seconds("last")
    return (flights.select("*", *[c.alias(f"next_{name}") for name, c in after.items()])
            .where("next_first is not null")
            .select("aircraft_registration", "flight_id", "next_flight_id", "destination_airport",
                    "next_origin_airport", F.floor(gap / 60).cast("long").alias("gap_minutes"),
                    (F.col("destination_airport") == F.col("next_origin_airport")).alias("connected")))
