"""Scalar column expressions: rounding, validity predicates and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig


def round1(c: Column | str) -> Column:
    """Round a double to one decimal, from its exact binary value, exact ties to even.

    Spark's `round` rounds half up and `bround` works on the decimal text, so
    both disagree with round-half-even on the binary value (72.35 is stored
    as 72.3499..., 72.25 is an exact tie).  `format_number` with a pattern
    formats the exact binary value with HALF_EVEN, so parsing it back gives
    the intended result.  A pattern (not an integer) keeps thousands
    separators out.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", col, F.lit("0.0")).cast("double")


def annotation_valid(lidar: Column | str = "num_lidar_pts", radar: Column | str = "num_radar_pts") -> Column:
    """An annotation is valid when a lidar or radar point confirms it (SQL null logic)."""
    lidar_c = F.col(lidar) if isinstance(lidar, str) else lidar
    radar_c = F.col(radar) if isinstance(radar, str) else radar
    return (lidar_c > 0) | (radar_c > 0)


def annotation_ghost(lidar: Column | str = "num_lidar_pts", radar: Column | str = "num_radar_pts") -> Column:
    """A ghost box has no lidar and no radar point; a null count is not zero."""
    lidar_c = F.col(lidar) if isinstance(lidar, str) else lidar
    radar_c = F.col(radar) if isinstance(radar, str) else radar
    return F.coalesce((lidar_c == 0) & (radar_c == 0), F.lit(False))


def count_true(pred: Column) -> Column:
    """Number of rows where `pred` is true (null counts as not true)."""
    return F.count(F.when(pred, F.lit(1)))


def readiness_band(score: Column | str, config: ReadinessConfig = DEFAULT_CONFIG) -> Column:
    """Band of a rounded score; floors are inclusive, best band first."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for name, floor in config.band_floors:
        expr = F.when(s >= F.lit(floor), F.lit(name)) if expr is None else expr.when(s >= F.lit(floor), F.lit(name))
    return expr.otherwise(F.lit(config.lowest_band))


def us_to_ms(c: Column) -> Column:
    """Integer microseconds to double milliseconds."""
    return c.cast("double") / F.lit(1000.0)
