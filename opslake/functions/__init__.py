"""Scalar column functions built from Spark's built-ins, so they stay JVM-side."""

from opslake.functions.scalar import (
    D,
    epoch_millis,
    exact_decimals,
    fill_missing,
    flag,
    haversine_km,
    indicator,
    json_field,
    latest_time,
    lookup_factor,
    month_key,
    normalize_heading,
    parse_instant,
    product,
    to_measure,
    travel_time_sec,
    truncate_millis,
)

__all__ = [
    "D",
    "epoch_millis",
    "exact_decimals",
    "fill_missing",
    "flag",
    "haversine_km",
    "indicator",
    "json_field",
    "latest_time",
    "lookup_factor",
    "month_key",
    "normalize_heading",
    "parse_instant",
    "product",
    "to_measure",
    "travel_time_sec",
    "truncate_millis",
]
