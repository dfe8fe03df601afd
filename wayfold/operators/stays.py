"""Stay point detection: long intervals of a user-day whose fixes remain near the first one."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import DAY_S, from_epoch_seconds, seconds_between
from wayfold.functions.geo import EARTH_RADIUS_M, CURRENT_POSITION
from wayfold.operators.density import cluster_by_density
from wayfold.operators.fixes import build_daily_tracks
from wayfold.operators.points import USER_DAY_KEYS

_STAY_SCHEMA = (
    "user_id bigint, arrival_s bigint, departure_s bigint, latitude double, longitude double, "
    "n_fixes bigint"
)


def stay_points(
    points: DataFrame, radius_m: float = 200.0, min_stay_s: int = 1200
) -> DataFrame:
    """Return one row per stay, located at its first fix.

    Each user-day is scanned in time order. An anchor fix and the consecutive fixes within
    ``radius_m`` of it form a stay if they span at least ``min_stay_s``; the scan then resumes
    after the stay. Otherwise the anchor advances by one fix. The algorithm is sequential, so it
    runs in NumPy on complete user-days, whose size is bounded. Fixes are streamed, so only one
    batch and one incomplete day are held in memory at a time.
    """
    detect_stays = partial(
        _detect_stays_in_batches, radius_m=radius_m, min_stay_s=min_stay_s
    )
    return (
        build_daily_tracks(points)
        .sortWithinPartitions(*USER_DAY_KEYS, "utc_s")
        .select(
            "user_id",
            F.unix_date("local_date").alias("date"),
            "utc_s",
            *CURRENT_POSITION,
        )
        .mapInArrow(detect_stays, _STAY_SCHEMA)
        .select(
            "user_id",
            from_epoch_seconds("arrival_s").alias("arrival_utc"),
            from_epoch_seconds("departure_s").alias("departure_utc"),
            *CURRENT_POSITION,
            "n_fixes",
        )
    )


def _rebatch_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rebatch sorted fixes on user-day boundaries, prepending a zero-based day index column."""
    carryover: list[np.ndarray] = []
    for batch in filter(len, batches):
        columns = [column.to_numpy() for column in batch.columns]
        if carryover:
            columns = [np.concatenate(chunks) for chunks in zip(carryover, columns)]
        user_ids, dates = columns[:2]
        day_ids = np.append(
            0, np.cumsum((user_ids[1:] != user_ids[:-1]) | (dates[1:] != dates[:-1]))
        )
        last_day_start = np.searchsorted(day_ids, day_ids[-1])
        if last_day_start:
            yield [column[:last_day_start] for column in (day_ids, *columns)]
        carryover = [column[last_day_start:] for column in columns]
    if carryover:
        yield [np.zeros(len(carryover[0]), dtype=np.int64), *carryover]


def _detect_stays_in_batches(
    batches: Iterator[pa.RecordBatch], radius_m: float, min_stay_s: int
) -> Iterator[pa.RecordBatch]:
    chord = 2 * np.sin(radius_m / EARTH_RADIUS_M / 2)
    for day_ids, user_ids, _, utc_s, latitude, longitude in _rebatch_by_day(batches):
        day_sizes = np.bincount(day_ids)
        lat_rad = np.radians(latitude)
        lon_rad = np.radians(longitude)
        vectors = np.column_stack(
            [
                np.cos(lat_rad) * np.cos(lon_rad),
                np.cos(lat_rad) * np.sin(lon_rad),
                np.sin(lat_rad),
            ]
        )
        day_end = np.cumsum(day_sizes)[day_ids]
        # Offset the days onto one monotonic timeline so a single search covers the whole batch.
        timeline_s = day_ids * DAY_S + utc_s - utc_s[day_end - day_sizes[day_ids]]
        min_last_index = np.searchsorted(timeline_s, timeline_s + min_stay_s)

        stay_ranges = np.array(
            list(_scan(vectors, min_last_index, day_end, chord)), dtype=np.int64
        )
        start, stop = stay_ranges.reshape(-1, 2).T
        yield pa.record_batch(
            {
                "user_id": user_ids[start],
                "arrival_s": utc_s[start],
                "departure_s": utc_s[stop - 1],
                "latitude": latitude[start],
                "longitude": longitude[start],
                "n_fixes": stop - start,
            }
        )


def _scan(
    vectors: np.ndarray, due: np.ndarray, day_end: np.ndarray, chord: float
) -> Iterator[tuple[int, int]]:
    """Yield the half-open index range of each stay.

    A stay starting at index ``i`` must include index ``due[i]`` to reach the minimum duration.
    """

    def exceeds_radius(left, right) -> np.ndarray:
        return np.square(vectors[left] - vectors[right]).sum(axis=-1) > chord**2

    def find_exit_index(anchor: int) -> int:
        start = anchor + 1
        chunk_size = due[anchor] - anchor + 1
        while start < day_end[anchor]:
            is_outside = exceeds_radius(
                anchor, slice(start, min(start + chunk_size, day_end[anchor]))
            )
            if is_outside.any():
                return start + is_outside.argmax()
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return day_end[anchor]

    candidates = np.flatnonzero(due < day_end)
    candidates = candidates[~exceeds_radius(candidates, due[candidates])]
    while len(candidates):
        anchor = candidates[0]
        stop = find_exit_index(anchor)
        n_consumed = np.searchsorted(candidates, stop)
        if stop > due[anchor]:
            yield anchor, stop
        else:
            # The exit fix also rules out intervening candidates that are too far from it.
            n_consumed = (
                1
                + np.append(
                    exceeds_radius(candidates[1:n_consumed], stop), False
                ).argmin()
            )
        candidates = candidates[n_consumed:]


def frequent_locations(
    stays: DataFrame, k: int = 3, cells_per_degree: int = 100
) -> DataFrame:
    """Return each user's top ``k`` grid cells by total dwell time ``stay_s``, with ``n_stays``."""
    duration_s = seconds_between("arrival_utc", "departure_utc").cast("bigint")
    cell_totals = stays.groupBy("user_id", *grid.cell(cells_per_degree)).agg(
        F.count("*").alias("n_stays"), F.sum(duration_s).alias("stay_s")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("stay_s"), "cell_row", "cell_col"
    )
    return cell_totals.select(
        "user_id",
        F.row_number().over(rank_window).alias("rank_no"),
        "cell_row",
        "cell_col",
        "n_stays",
        "stay_s",
    ).filter(F.col("rank_no") <= k)


def cluster_stays(
    stays: DataFrame, radius_m: float = 100.0, min_neighbours: int = 4
) -> DataFrame:
    """Cluster stays by density, adding a ``core`` flag and ``cluster_no`` (null for noise)."""
    key_columns = ["user_id", "arrival_utc"]
    return cluster_by_density(stays, key_columns, radius_m, min_neighbours)
