"""General-purpose column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def date_of_max(value: ColumnOrName, date: ColumnOrName = "local_date") -> Column:
    """Aggregate to the date of the maximum value, breaking ties by earliest date (nulls first)."""
    value = as_column(value)
    sort_key = F.struct((-value).alias("rank"), as_column(date).alias("date"))
    return F.min(F.when(value.isNotNull(), sort_key))["date"]


def first_date_of_min(value: ColumnOrName, date: ColumnOrName = "local_date") -> Column:
    """Aggregate to the date of the minimum value, breaking ties by earliest date (nulls last)."""
    value, date = as_column(value), as_column(date)
    sort_key = F.struct(
        value.alias("rank"), date.isNull().alias("undated"), date.alias("date")
    )
    return F.min(F.when(value.isNotNull(), sort_key))["date"]


def stable_sum(value: ColumnOrName) -> Column:
    """Sum as decimals so the result is independent of row order and equal totals compare equal."""
    return F.sum(as_column(value).cast("decimal(38, 18)")).cast("double")
