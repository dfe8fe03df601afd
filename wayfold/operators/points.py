"""Convert raw logger rows to typed points in local time, preserving all rows and extra columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    DAY_S,
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    from_epoch_seconds,
    parse_seconds,
)
from wayfold.functions.columns import finite
from wayfold.sources.tables import MEASUREMENT_FIELDS

USER_DAY_KEYS = ["user_id", "local_date"]


def normalize_points(raw: DataFrame) -> DataFrame:
    """Replace ``utc_date`` and ``utc_time`` with the timestamp ``ts`` and epoch seconds ``utc_s``.

    Both output columns are null if either input is invalid.
    """
    parsed = raw.withColumn("utc_s", parse_seconds("utc_date", "utc_time"))
    return parsed.withColumn("ts", from_epoch_seconds("utc_s")).drop(
        "utc_date", "utc_time"
    )


def shift_timezone(normalized: DataFrame, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Shift ``serial_day`` by a fixed offset, and add ``local_s``, ``local_ts`` and ``local_date``.

    The serial day and UTC time are shifted independently; a null in one is not filled from the other.
    """
    shifted = normalized.withColumns(
        {
            "serial_day": F.col("serial_day") + offset_s / DAY_S,
            "local_s": F.col("utc_s") + offset_s,
        }
    )
    return shifted.withColumns(
        {
            "local_ts": from_epoch_seconds("local_s"),
            "local_date": date_from_epoch_seconds("local_s"),
        }
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with null so that aggregations ignore them."""
    return df.withColumns({name: finite(name) for name in MEASUREMENT_FIELDS})


def local_points(raw: DataFrame, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Convert raw logger rows to typed points in local time, with finite or null measurements."""
    return shift_timezone(normalize_points(nullify_non_finite(raw)), offset_s)
