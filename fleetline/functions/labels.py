"""Names the capacity plan gives its shift columns and outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_label(start: Column, end: Column) -> Column:
    """Shift column name ``capacity_shift_{start}_{end}``."""
    return F.concat(F.lit("capacity_shift_"), start.cast("string"), F.lit("_"), end.cast("string"))


def plan_day(date: Column) -> Column:
    """The ISO day that names a per-date output."""
    return F.date_format(date, "yyyy-MM-dd")
