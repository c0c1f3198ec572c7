"""Numeric aggregates whose results do not depend on the order rows are summed in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as decimals with nine places, so every partitioning gives the same double.
EXACT_SUM_TYPE = "decimal(38,9)"


def exact_sum(col: Column | str, zero_when_empty: bool = True) -> Column:
    """Sum of the non-null values as a double, independent of summation order."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero_when_empty else total


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values (null when there are none), independent of summation order."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.sum(c.cast(EXACT_SUM_TYPE)).cast("double") / F.count(c)).cast("double")
