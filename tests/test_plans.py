"""Plan shape of the main jobs: no Python UDF, no cartesian product or
nested-loop join, the fleet filter pushed into the scan, and no window
without a partition key."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starforge import jobs
from starforge.plans import intake
from starforge.sources.tables import Inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

JOBS = ["clean_flights", "star_schema", "flights_fact", "airports_dim", "quarantine_reports",
        "busiest_airports_daily", "latest_position_per_aircraft", "zone_traffic",
        "flight_tracks", "snapshot_diff", "unknown_codes", "airline_daily_rollup"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert not spec.startswith(("specifiedwindowframe", "RowFrame")), \
            f"{name} has a window without partition key: {spec}"


def test_fleet_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.clean_flights(spark, small_dir))
    assert re.search(r"PushedFilters: \[In\(aircraft_code", text)
    assert "ReadSchema" in text and "received_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_quarantine_moves_only_the_columns_it_needs(spark, small_dir):
    text = plan_text(intake.quarantine_reports(Inputs.load(spark, small_dir).reports))
    for scan in text.split("ReadSchema")[1:]:
        assert "latitude" not in scan.split("\n")[0]
