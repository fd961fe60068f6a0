"""Column expressions built only from Spark's own functions, so they stay
inside whole-stage code generation."""

from starforge.functions.columns import (
    calendar_parts,
    empty_to_null,
    epoch_day,
    haversine_km,
    label_day,
    label_epoch_seconds,
    label_timestamp,
    marker_to_null,
    seconds_to_label,
)

__all__ = [
    "calendar_parts",
    "empty_to_null",
    "epoch_day",
    "haversine_km",
    "label_day",
    "label_epoch_seconds",
    "label_timestamp",
    "marker_to_null",
    "seconds_to_label",
]
