"""Entry points: one job per function, each taking a SparkSession and the
folder (any Hadoop URI) that holds the landed tables ``position_reports``,
``flight_details``, ``airline_codes``, ``airport_codes`` and ``zones``.

Every job returns a DataFrame. Jobs that publish or keep state write below
the session's shared checkpoint folder (``spark.checkpoint.dir``), in a
sub-folder named after the job and the input folder, unless a location is
passed explicitly.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import (
    airports,
    checks,
    etl,
    history,
    imputation,
    intake,
    network,
    paths,
    profile,
    reports,
    sketches,
    star,
    warehouse,
)
from starforge.schemas import FEED_CAP, FLEET_TYPES
from starforge.session import input_tag, shared_path
from starforge.sources import tables as src
from starforge.sources.history_files import read_history
from starforge.sources.tables import Inputs, table_path
from starforge.streaming import reports as streams
from starforge.streaming.landing import one_file_pattern
from starforge.streaming.scheduled import scheduled_runs as make_scheduled_runs
from starforge.streaming.snapshots import stream_snapshots as stream_snapshot_run


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.load(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """The clean flights; ``reused`` writes them once to the shared folder for
    jobs whose plan reads them more than once."""
    i = _inputs(spark, data_dir)
    clean = star.clean_flights(i.reports, i.details)
    return star.shared(clean) if reused else clean


def _rows(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """The clean flights without ids and details, for jobs that use neither."""
    rows = star.clean_rows(_inputs(spark, data_dir).reports)
    return star.shared(rows) if reused else rows


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    return shared_path(spark, job, input_tag(data_dir))


# ----------------------------------------------------------------- scans ---

def scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed reports bound to the declared schema by name; records that do
    not fit are set aside (see ``scan_positions_quarantine``)."""
    return src.scan_positions(spark, table_path(data_dir, "position_reports")).rows


def scan_positions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed report records whose values do not fit the declared types."""
    return src.scan_positions(spark, table_path(data_dir, "position_reports")).quarantine


def scan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_details(spark, table_path(data_dir, "flight_details"))


def scan_airline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_airline_lookup(spark, table_path(data_dir, "airline_codes"))


def scan_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_airport_lookup(spark, table_path(data_dir, "airport_codes"))


def import_lookups_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lookups from the CSV files ``airline_codes.csv`` and ``airport_codes.csv``."""
    return src.import_lookups(src.scan_airline_lookup_csv(spark, src.csv_path(data_dir, "airline_codes")),
                              src.scan_airport_lookup_csv(spark, src.csv_path(data_dir, "airport_codes")))


def import_published_history(spark: SparkSession, root: str) -> DataFrame:
    """The star schema of all snapshots that lie below ``root`` as plain CSV files, one
    folder for each run, with every flight matched to its own aircraft."""
    return star.star_schema(star.StarSchema(None, materialize=False, **read_history(spark, root)))


# ------------------------------------------------------- intake steps ---

def filter_fleet(spark: SparkSession, data_dir: str, fleet: Sequence[str] = FLEET_TYPES
                 ) -> DataFrame:
    return intake.filter_fleet(_inputs(spark, data_dir).reports, fleet)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.sentinel_to_null(_inputs(spark, data_dir).reports)


def require_not_null(spark: SparkSession, data_dir: str,
                     field: str = "aircraft_registration") -> DataFrame:
    return intake.require_not_null(_inputs(spark, data_dir).reports, field)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.dedup_first(_inputs(spark, data_dir).reports)


def cap_per_type(spark: SparkSession, data_dir: str, n: int = FEED_CAP) -> DataFrame:
    return intake.cap_per_type(_inputs(spark, data_dir).reports, n)


def count_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_flights(_inputs(spark, data_dir).reports)


def tag_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.tag_aircraft_type(_inputs(spark, data_dir).reports)


def enrich_details(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rows = i.reports.select("ingest_seq", "snapshot_id", "flight_id").dropDuplicates(
        ["ingest_seq"])
    return star.enrich_details(rows, i.details).select(
        "ingest_seq", "snapshot_id", "flight_id", "aircraft_model", "aircraft_country_id")


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return star.extract_snapshot(i.reports, i.details)


def quarantine_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Dropped reports with their reason, written as Parquet and read back."""
    path = out or _out(spark, "quarantine_reports", data_dir)
    intake.quarantine_reports(_inputs(spark, data_dir).reports).write.mode("overwrite") \
        .parquet(path)
    return spark.read.parquet(path)


def require_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.require_complete(_inputs(spark, data_dir).airports)


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.empty_to_null(_inputs(spark, data_dir).airlines)


def lookup_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return intake.lookup_airline(i.reports, i.airlines)


def lookup_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return intake.lookup_airport(star.clean_flights(i.reports, i.details), i.airports)


# ---------------------------------------------------------- star schema ---

def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def airlines_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return star.airlines_dim(star.clean_flights(i.reports, i.details), i.airlines)


def aircrafts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star(_inputs(spark, data_dir)).aircrafts_dim


def airports_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.airports_dim(_rows(spark, data_dir, reused=True),
                             _inputs(spark, data_dir).airports)


def airports_dim_origin_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.airports_dim(_rows(spark, data_dir, reused=True),
                             _inputs(spark, data_dir).airports, destinations_need_origin=True)


def datetimes_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.datetimes_dim(_rows(spark, data_dir))


def flights_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star(_inputs(spark, data_dir)).flights_fact


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_schema(star.build_star(_inputs(spark, data_dir)))


def conform_flights_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.conform_flights_facts(star.build_star(_inputs(spark, data_dir)).flights_fact)


def conform_aircrafts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star.build_star(_inputs(spark, data_dir))
    return checks.conform_aircrafts_dim(s.clean, s.aircrafts_dim)


def conform_airlines_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.conform_airlines_dim(star.build_star(_inputs(spark, data_dir)).airlines_dim)


# ---------------------------------------------------------- constraints ---

def _checked(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return checks.checked_tables(star.build_star(_inputs(spark, data_dir)))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_key(_checked(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_checked(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_checked(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_length(_checked(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(_checked(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.constraint_report(star.build_star(_inputs(spark, data_dir)))


def cascade_delete_airports(spark: SparkSession, data_dir: str,
                            codes: Sequence[str] | None = None, out: str | None = None
                            ) -> DataFrame:
    """Delete airports by code with cascade; the surviving facts, airports
    and aircraft are written side by side and the facts' keys returned. By
    default every code that has airport id 0 in some snapshot is deleted."""
    s = star.build_star(_inputs(spark, data_dir))
    if codes is None:
        codes = [r[0] for r in s.airports_dim.where("id = 0").select("airport_iata")
                 .distinct().collect()]
    facts, airports_left, aircraft_left = checks.cascade_delete_airports(s, codes)
    root = out or _out(spark, "cascade_delete_airports", data_dir)
    airports_left.write.mode("overwrite").parquet(f"{root}/airports_dim")
    aircraft_left.write.mode("overwrite").parquet(f"{root}/aircrafts_dim")
    facts.write.mode("overwrite").parquet(f"{root}/flights_fact")
    return spark.read.parquet(f"{root}/flights_fact").select(
        "snapshot_id", "aircraft_id", "origin_airport_id", "destination_airport_id",
        "datetimes_id")


def restrict_delete_airlines(spark: SparkSession, data_dir: str,
                             codes: Sequence[str] | None = None) -> DataFrame:
    """Blocked airline deletions; by default every airline code is requested."""
    s = star.build_star(_inputs(spark, data_dir))
    if codes is None:
        return checks.C.restrict_delete(
            s.airlines_dim.select("snapshot_id", "id", "airline_iata"), "id", s.aircrafts_dim,
            "airline_id").select("snapshot_id", "id", "airline_iata", "references")
    return checks.restrict_delete_airlines(s, codes)


# -------------------------------------------------------------- reports ---

def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star.build_star(_inputs(spark, data_dir))
    return reports.flights_per_airline(s.clean, s.airlines_dim)


def busiest_airports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_airports_daily(_rows(spark, data_dir, reused=True))


def route_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_counts_daily(_rows(spark, data_dir))


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_mix(_rows(spark, data_dir))


def ground_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ground_share(_rows(spark, data_dir))


def altitude_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.altitude_by_type(_rows(spark, data_dir))


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_staleness(_rows(spark, data_dir))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_snapshots(_inputs(spark, data_dir).reports)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_landings(_inputs(spark, data_dir).reports)


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.detail_coverage(_clean(spark, data_dir))


def airline_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_daily_rollup(_rows(spark, data_dir))


def approx_distinct_aircraft_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_aircraft_daily(_rows(spark, data_dir))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_altitude_quantiles(_rows(spark, data_dir))


def approx_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_origins(_rows(spark, data_dir))


def top_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_per_airline(_rows(spark, data_dir))


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flight_tracks(_rows(spark, data_dir))


def track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.track_distance(_rows(spark, data_dir))


def onground_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.onground_transitions(_rows(spark, data_dir))


def latest_position_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_position_per_aircraft(_rows(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_diff(_rows(spark, data_dir, reused=True),
                                 _inputs(spark, data_dir).reports)


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_utilization(_rows(spark, data_dir))


def aircraft_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_model_backfill(_clean(spark, data_dir, reused=True))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_registrations(_rows(spark, data_dir))


def aircraft_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_type_conflicts(_rows(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str, max_kmh: float = 1200.0) -> DataFrame:
    return reports.position_jumps(_rows(spark, data_dir), max_kmh)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return reports.unknown_codes(_clean(spark, data_dir, reused=True), i.airlines,
                                 i.airports, star.complete_airports(i.airports))


def lookup_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return reports.lookup_code_conflicts(i.airlines, i.airports,
                                         star.complete_airports(i.airports))


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = src.read_zones(spark, table_path(data_dir, "zones"))
    return sketches.zone_traffic(_rows(spark, data_dir), zones)


def impute_missing_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.impute_missing_destination(_clean(spark, data_dir, reused=True))


# -------------------------------------------------------------- network ---

def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_network_components(_rows(spark, data_dir, reused=True))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_hub_rank(_rows(spark, data_dir, reused=True))


def hops_from_airport(spark: SparkSession, data_dir: str, source: str | None = None
                      ) -> DataFrame:
    """Hops from ``source``; by default from the busiest origin over the period."""
    clean = _rows(spark, data_dir, reused=True)
    if source is None:
        top = (clean.where("origin_airport is not null").groupBy("origin_airport").count()
               .orderBy("count", "origin_airport", ascending=[False, True]).first())
        source = top[0] if top else ""
    return network.hops_from_airport(clean, source)


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_competition(_rows(spark, data_dir))


# ------------------------------------------------------------- airports ---

def locate_grounded_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.locate_grounded_aircraft(_rows(spark, data_dir), _inputs(spark, data_dir).airports)


def arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.arrival_estimates(_rows(spark, data_dir), _inputs(spark, data_dir).airports)


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_rotations(_rows(spark, data_dir))


# ----------------------------------------------------------- feed quality ---

def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return profile.feed_profile(position_reports=i.reports, flight_details=i.details)


def daily_aircraft_sketches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the sketches of all days and estimate distinct aircraft from them."""
    store = path or _out(spark, "daily_aircraft_sketches", data_dir)
    sketches.store_daily_sketches(_rows(spark, data_dir), store)
    return sketches.aircraft_to_date(sketches.read_daily_sketches(spark, store))


# -------------------------------------------------------------- history ---

def upsert_aircraft_registry(spark: SparkSession, data_dir: str, path: str | None = None
                             ) -> DataFrame:
    i = _inputs(spark, data_dir)
    return history.upsert_aircraft_registry(
        spark, star.enrich_details(star.clean_rows(i.reports), i.details),
        path or _out(spark, "aircraft_registry", data_dir), i.reports.select("snapshot_id"))


def aircraft_history_scd2(spark: SparkSession, data_dir: str, path: str | None = None
                          ) -> DataFrame:
    i = _inputs(spark, data_dir)
    rows = star.clean_rows(i.reports).withColumn("aircraft_model", F.lit(None).cast("string"))
    return history.upsert_aircraft_history(
        spark, rows, path or _out(spark, "aircraft_history", data_dir), i.reports.select("snapshot_id"))


def merge_airlines_seen(spark: SparkSession, data_dir: str, path: str | None = None
                        ) -> DataFrame:
    i = _inputs(spark, data_dir)
    return history.merge_airlines_seen(
        spark, star.clean_rows(i.reports), star.airline_names(i.airlines),
        path or _out(spark, "airlines_seen", data_dir), i.reports.select("snapshot_id"))


def history_warehouse(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load all snapshots into the warehouse and return its fact table with codes and keys."""
    i = _inputs(spark, data_dir)
    store = warehouse.Warehouse(spark, path or _out(spark, "warehouse", data_dir))
    store.load(i)
    return store.flights()


# ------------------------------------------------------------ publishing ---

def snapshot_etl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return etl.snapshot_etl(spark, _inputs(spark, data_dir),
                            out or _out(spark, "published", data_dir))


def republish_lookup_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish anew the snapshots that lookup changes since the last run alter."""
    return etl.republish_lookup_changes(spark, _inputs(spark, data_dir),
                                        out or _out(spark, "published", data_dir))


def backfill_snapshots(spark: SparkSession, data_dir: str, from_snapshot: str | None = None,
                       to_snapshot: str | None = None, out: str | None = None) -> DataFrame:
    """Republish a range of snapshots; by default from the first landed one to the last."""
    i = _inputs(spark, data_dir)
    if from_snapshot is None or to_snapshot is None:
        first, last = i.reports.selectExpr("min(snapshot_id)", "max(snapshot_id)").first()
        from_snapshot = (first or "") if from_snapshot is None else from_snapshot
        to_snapshot = (last or "") if to_snapshot is None else to_snapshot
    return etl.backfill_snapshots(spark, i, out or _out(spark, "published", data_dir),
                                  from_snapshot, to_snapshot)


def export_airports_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return etl.export_airports_csv(spark, _inputs(spark, data_dir),
                                   out or _out(spark, "airports_csv", data_dir))


def export_flight_paths(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the path of every flight as GeoJSON to a new folder and read it back."""
    folder = out or f"{_out(spark, 'flight_paths', data_dir)}/{uuid.uuid4().hex}"
    paths.write_geojson(paths.flight_paths(_rows(spark, data_dir)), folder)
    return paths.read_geojson(spark, folder)


# ------------------------------------------------------------- streaming ---

def _stream_source(data_dir: str) -> str:
    return one_file_pattern(table_path(data_dir, "position_reports"))


def stream_dedup_reports(spark: SparkSession, data_dir: str, root: str | None = None
                         ) -> DataFrame:
    return streams.stream_dedup_reports(
        spark, _stream_source(data_dir), root or _out(spark, "stream_dedup_reports", data_dir))


def stream_flight_counts(spark: SparkSession, data_dir: str, root: str | None = None
                         ) -> DataFrame:
    return streams.stream_flight_counts(
        spark, _stream_source(data_dir), root or _out(spark, "stream_flight_counts", data_dir))


def stream_hourly_airline_reports(spark: SparkSession, data_dir: str, root: str | None = None
                                  ) -> DataFrame:
    return streams.stream_hourly_airline_reports(
        spark, _stream_source(data_dir),
        root or _out(spark, "stream_hourly_airline_reports", data_dir))


def stream_latest_positions(spark: SparkSession, data_dir: str, root: str | None = None
                            ) -> DataFrame:
    return streams.stream_latest_positions(
        spark, _stream_source(data_dir), root or _out(spark, "stream_latest_positions", data_dir))


def stream_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or _out(spark, "stream_snapshots", data_dir)
    return stream_snapshot_run(spark, _stream_source(data_dir), _inputs(spark, data_dir),
                               f"{base}/state", f"{base}/published")


def scheduled_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The half-hourly job over all that has landed: what each run published. Use
    ``streaming.scheduled.ScheduledRuns.start`` to keep it running."""
    base = root or _out(spark, "scheduled_runs", data_dir)
    return make_scheduled_runs(
        spark, _stream_source(data_dir), one_file_pattern(table_path(data_dir, "flight_details")),
        lambda: _inputs(spark, data_dir), f"{base}/state", f"{base}/published")
