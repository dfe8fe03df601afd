"""Cutoff date for the time-based train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLD_OUT_FROM = "2023-10-01"


def is_held_out(hold_out_from: str) -> Column:
    """Return whether ``start_utc`` is on or after the UTC cutoff date."""
    return F.col("start_utc") >= F.lit(hold_out_from).cast("timestamp_ntz")
