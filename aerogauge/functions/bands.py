"""Index bands and coverage labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerogauge import rules


def index_band(value: Column) -> Column:
    """Good, Satisfactory, Moderate, Poor, Very Poor or Severe; null for null."""
    expr = None
    for upper, name in rules.INDEX_BANDS:
        expr = F.when(value <= upper, name) if expr is None else expr.when(value <= upper, name)
    return F.when(value.isNotNull(), expr.otherwise(rules.TOP_BAND))


def coverage(distance_km: Column) -> Column:
    """Coverage label of a station at a distance; null for null. A negative or
    NaN distance is an error, as no pair of places has one."""
    expr = None
    for upper, label in rules.COVERAGE_BANDS:
        expr = F.when(distance_km < upper, label) if expr is None else expr.when(distance_km < upper, label)
    impossible = F.isnan(distance_km) | (distance_km < 0)
    wrong = F.raise_error(F.concat(F.lit("impossible distance: "), distance_km.cast("string"))).cast("string")
    return F.when(impossible, wrong).when(distance_km.isNotNull(), expr.otherwise(rules.COVERAGE_FAR))


def coverage_note(label: Column) -> Column:
    """The explanation that goes with a coverage label."""
    pairs = [F.lit(text) for pair in rules.COVERAGE_NOTES.items() for text in pair]
    return F.create_map(*pairs)[label]
