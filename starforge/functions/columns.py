"""Scalar column functions.

All calendar arithmetic works on epoch seconds and integer day numbers, so the
results never depend on the session time zone and stay right past 2038.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.schemas import MISSING_MARKER

SECONDS_PER_DAY = 86400
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_to_null(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Null when the whole value equals the marker (case-sensitive), else the value."""
    return F.nullif(_col(c), F.lit(marker))


def empty_to_null(c: Column | str) -> Column:
    """Null when the value is exactly the empty string; spaces are kept."""
    return F.nullif(_col(c), F.lit(""))


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch second."""
    s = _col(seconds)
    days = F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def calendar_parts(seconds: Column | str) -> dict[str, Column]:
    """Year, month, day, hour, minute and second of an epoch second in UTC."""
    s = _col(seconds)
    date = epoch_day(s)
    in_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": (in_day / 3600).cast("int"),
        "minute": ((in_day % 3600) / 60).cast("int"),
        "second": (in_day % 60).cast("int"),
    }


def label_epoch_seconds(label: Column | str) -> Column:
    """Epoch seconds of a snapshot label ``yyyyMMdd'T'HHmm`` read as a UTC minute."""
    lab = _col(label)
    date = F.to_date(F.substring(lab, 1, 8), "yyyyMMdd")
    minutes = (F.substring(lab, 10, 2).cast("int") * 60 + F.substring(lab, 12, 2).cast("int"))
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY + minutes.cast("long") * 60


def label_timestamp(label: Column | str) -> Column:
    """The snapshot label as a timestamp instant (UTC)."""
    return F.timestamp_seconds(label_epoch_seconds(label))


def label_day(label: Column | str) -> Column:
    """UTC date of a snapshot label."""
    return F.to_date(F.substring(_col(label), 1, 8), "yyyyMMdd")


def seconds_to_label(seconds: Column | str) -> Column:
    """Snapshot label ``yyyyMMdd'T'HHmm`` of an epoch second, in UTC."""
    s = _col(seconds)
    parts = calendar_parts(s)
    return F.format_string("%04d%02d%02dT%02d%02d", parts["year"], parts["month"],
                           parts["day"], parts["hour"], parts["minute"])


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points on a sphere, in km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
