"""A point table keyed by user and second, and its incrementally refreshed daily summary."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    from_epoch_seconds,
    parse_date,
    parse_seconds,
)
from wayfold.operators.points import USER_DAY_KEYS, nullify_non_finite, shift_timezone
from wayfold.operators.summaries import user_day_summary
from wayfold.scale.scratch import cached
from wayfold.scale.skew import split_oversized_groups
from wayfold.sources.stored import StoredTable

_KEY_COLUMNS = ["utc_s", "user_id"]
_VALUE_COLUMNS = ["latitude", "longitude", "all_zero", "altitude_ft", "serial_day"]
# Archive rows with the same key are deduplicated by keeping the lowest in this sort order.
_ARCHIVE_ORDER = ["latitude", "longitude", "altitude_ft", "serial_day", "all_zero"]
# Uploads with the same key are deduplicated by keeping the highest in this sort order.
_ARRIVAL_COLUMNS = ["received_at", "upload_id"]


def _has_valid_key() -> Column:
    return (
        F.col("user_id").isNotNull() & parse_seconds("utc_date", "utc_time").isNotNull()
    )


def _deduplicate_by_key(rows: DataFrame, *order_by: Column) -> DataFrame:
    # Spark also applies the rank filter before the shuffle, which limits skew from duplicates.
    rank = F.row_number().over(Window.partitionBy(_KEY_COLUMNS).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter("rank = 1").drop("rank")


class PointStore:
    """Archive points with uploads upserted. Rows without a user or a valid time are quarantined.

    Each stored upload retains its arrival time and ID, and is only replaced by a later arrival.
    Merges are therefore idempotent and independent of batching and order.
    """

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        self._offset_s = offset_s
        # The date is derived from the key. Putting it first lets ranking and writing share one sort.
        keys = ["local_date", *_KEY_COLUMNS]
        self._points = StoredTable(spark, f"{root}/points", keys, filed_by="local_date")
        self.archive_quarantine = StoredTable(spark, f"{root}/archive_quarantine")
        self.upload_quarantine = StoredTable(
            spark, f"{root}/upload_quarantine", ["upload_id"], filed_by="received_at"
        )

    def build(self, archive: DataFrame) -> None:
        """Run the initial archive load, unless it has already completed."""
        if self._points.exists():
            return
        self.archive_quarantine.replace(archive.filter(~_has_valid_key()))
        order_by = [F.asc_nulls_last(name) for name in _ARCHIVE_ORDER]
        # A valid time has only one string representation, so hot keys can be found without parsing.
        normalized = archive.withColumn("utc_date", F.substring("utc_date", 1, 10))
        ordinary, oversized = split_oversized_groups(
            normalized, ["user_id", "utc_date", "utc_time"]
        )
        rows = self.identified(ordinary)
        if oversized is not None:
            rows = rows.unionByName(
                _deduplicate_by_key(self.identified(oversized), *order_by)
            )
        null_arrival = F.lit(None).cast(
            "struct<received_at: timestamp_ntz, upload_id: bigint>"
        )
        rows = self._stored(rows, F.lit("kept"), null_arrival)
        # Unlike local days, UTC days can be counted from the date string alone.
        utc_dates = archive.select(parse_date("utc_date"))
        self._points.replace_with_first(
            rows, order_by, date_from_epoch_seconds("utc_s"), utc_dates
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert uploads into the affected days, rewriting only the months that change."""
        self.upload_quarantine.upsert(uploads.filter(~_has_valid_key()))
        latest = _deduplicate_by_key(
            self.identified(uploads), *map(F.desc, _ARRIVAL_COLUMNS)
        )
        with cached(latest):
            existing = self._points.read_days(latest).select(
                *_KEY_COLUMNS, "origin", "arrival"
            )
            arrival = F.struct(*_ARRIVAL_COLUMNS)
            is_newer = F.col("arrival").isNull() | (arrival > F.col("arrival"))
            in_archive = F.col("origin").isin("kept", "replaced")
            origin = F.when(in_archive, "replaced").otherwise("inserted")
            updates = latest.join(existing, _KEY_COLUMNS, "left").filter(is_newer)
            self._points.upsert(self._stored(updates, origin, arrival))

    def read(self) -> DataFrame:
        """Return the points in UTC, each with its ``origin``: kept, inserted or replaced."""
        utc_ts = from_epoch_seconds("utc_s").alias("utc_ts")
        return self._points.read().select("user_id", utc_ts, *_VALUE_COLUMNS, "origin")

    def local_points(self, user_days: DataFrame | None = None) -> DataFrame:
        """Return points in the operators' input schema, optionally filtered to ``user_days``."""
        points = (
            self._points.read()
            if user_days is None
            else self._points.read_days(user_days)
        )
        normalized = points.select(*_KEY_COLUMNS, *_VALUE_COLUMNS)
        return shift_timezone(nullify_non_finite(normalized), self._offset_s)

    def identified(self, raw: DataFrame) -> DataFrame:
        """Return the logger rows that have a valid key, with ``utc_s`` and ``local_date`` added."""
        return (
            raw.filter(_has_valid_key())
            .withColumn("utc_s", parse_seconds("utc_date", "utc_time"))
            .withColumn(
                "local_date", date_from_epoch_seconds(F.col("utc_s") + self._offset_s)
            )
            .drop("utc_date", "utc_time")
        )

    @staticmethod
    def _stored(rows: DataFrame, origin: Column, arrival: Column) -> DataFrame:
        return rows.select(
            *_KEY_COLUMNS,
            "local_date",
            *_VALUE_COLUMNS,
            origin.alias("origin"),
            arrival.alias("arrival"),
        )


class DailySummaryStore:
    """A :class:`PointStore` together with its summary per user-day."""

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        self.points = PointStore(spark, root, offset_s)
        self._summary = StoredTable(
            spark, f"{root}/summary", USER_DAY_KEYS, filed_by="local_date"
        )

    def build(self, archive: DataFrame) -> None:
        """Load the archive and build its summary, skipping any step that has already completed."""
        self.points.build(archive)
        if not self._summary.exists():
            self._summary.replace(
                self._summarize(self.points.local_points(), refreshed=False)
            )

    def refresh(self, uploads: DataFrame) -> None:
        """Merge uploads and recompute only the affected user-days.

        Affected days are derived from the uploads rather than from the rows the merge changed, so
        a run interrupted between the two steps can be completed by rerunning it.
        """
        self.points.merge(uploads)
        with cached(
            self.points.identified(uploads).select(USER_DAY_KEYS).distinct()
        ) as affected_days:
            points = self.points.local_points(affected_days)
            self._summary.upsert(self._summarize(points, refreshed=True))

    def read(self) -> DataFrame:
        """Return the summary. ``refreshed`` flags the days that contain an uploaded point."""
        return self._summary.read()

    @staticmethod
    def _summarize(points: DataFrame, refreshed: bool) -> DataFrame:
        # Points are unique per user and second, so every user-day fits in a single task.
        summary = user_day_summary(points, bounded=True)
        return summary.drop("n_segments").withColumn("refreshed", F.lit(refreshed))
