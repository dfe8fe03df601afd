"""Repair altitudes within each recording (a sequence of a user's fixes with no long gap)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.operators.fixes import MAX_GAP_S, compute_fix_steps
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.runs import with_run_start_fix
from wayfold.operators.trips import is_trip_start
from wayfold.scale.scratch import materialize

_RECORDING_DAY_KEYS = [*USER_DAY_KEYS, "recording"]
_NEIGHBOUR_WINDOW_FUNCTIONS = {"before": "lag", "after": "lead"}


def repair_altitudes(
    points: DataFrame,
    plausible_ft: tuple[float, float] = (-1500, 60_000),
    max_deviation_ft: float = 3000,
    n_neighbours: int = 2,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Return every fix with a repaired ``altitude_ft`` and the ``status`` of its original reading.

    A plausible reading is ``good`` if it is within ``max_deviation_ft`` of the centred rolling
    median over itself and up to ``n_neighbours`` plausible readings per side, equally many on both.
    Other readings are ``rejected`` or ``missing`` and are linearly interpolated in time between the
    surrounding good readings. The ends of a recording are filled with the nearest good reading,
    and a recording with no good readings gets nulls.
    """
    altitude = F.col("altitude_ft")
    fixes = with_run_start_fix(
        compute_fix_steps(points, max_gap_s, carry=["altitude_ft"]), is_trip_start()
    )
    fixes = fixes.select(
        *USER_DAY_KEYS, F.col("opening.utc_s").alias("recording"), "utc_s", altitude
    )

    is_plausible = altitude.between(*plausible_ft)
    half_width = F.least(*map(F.size, _NEIGHBOUR_WINDOW_FUNCTIONS))
    window_values = F.concat(
        F.array(altitude),
        *(F.slice(side, 1, half_width) for side in _NEIGHBOUR_WINDOW_FUNCTIONS),
    )
    is_inlier = is_plausible & (
        F.abs(altitude - F.get(F.sort_array(window_values), half_width))
        <= max_deviation_ft
    )
    status = (
        F.when(is_inlier, "good")
        .when(altitude.isNull(), "missing")
        .otherwise("rejected")
    )
    classified = _with_neighbouring_values(
        fixes, F.when(is_plausible, altitude), n_neighbours
    )
    classified = classified.select(*fixes.columns, status.alias("status"))

    is_good = F.col("status") == "good"
    prev_good, next_good = (F.get(side, 0) for side in _NEIGHBOUR_WINDOW_FUNCTIONS)
    fraction = (F.col("utc_s") - prev_good["utc_s"]) / (
        next_good["utc_s"] - prev_good["utc_s"]
    )
    start = prev_good["altitude_ft"]
    end = next_good["altitude_ft"]
    repaired = F.coalesce(
        F.when(is_good, altitude), start + (end - start) * fraction, start, end
    )
    return _with_neighbouring_values(
        classified, F.when(is_good, F.struct("utc_s", altitude)), 1
    ).select(
        "user_id",
        from_epoch_seconds("utc_s").alias("utc_ts"),
        repaired.alias("altitude_ft"),
        "status",
    )


def _with_neighbouring_values(fixes: DataFrame, value: Column, count: int) -> DataFrame:
    """Add the ``count`` nearest non-null values ``before`` and ``after`` each fix, nearest first.

    A recording can last for months, so it is partitioned by day. A summary with one row per day
    propagates each day's boundary values to the surrounding days.
    """

    def nearest_values(
        window_func: str, column: str, keys: list[str], order_by: str
    ) -> Column:
        window = (
            f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        )
        shifted = (
            F.expr(f"{window_func}({column}, {i + 1}) {window}") for i in range(count)
        )
        return F.array_compact(F.array(*shifted))

    def boundary_values(side: str) -> Column:
        values = F.array_compact(F.concat(F.array("value"), side))
        agg_func = F.max_by if side == "before" else F.min_by
        return agg_func(F.when(F.size(values) > 0, values), "utc_s").alias(side)

    same_day_columns = {
        side: nearest_values(window_func, "value", _RECORDING_DAY_KEYS, "utc_s")
        for side, window_func in _NEIGHBOUR_WINDOW_FUNCTIONS.items()
    }
    fixes = materialize(
        fixes.withColumn("value", value).withColumns(same_day_columns), "altitudes"
    )
    cross_day_columns = (
        F.flatten(
            nearest_values(window_func, side, ["user_id", "recording"], "local_date")
        ).alias(f"far_{side}")
        for side, window_func in _NEIGHBOUR_WINDOW_FUNCTIONS.items()
    )
    cross_day_neighbours = (
        fixes.groupBy(_RECORDING_DAY_KEYS)
        .agg(*map(boundary_values, _NEIGHBOUR_WINDOW_FUNCTIONS))
        .select(*_RECORDING_DAY_KEYS, *cross_day_columns)
    )
    return fixes.join(cross_day_neighbours, _RECORDING_DAY_KEYS).withColumns(
        {
            side: F.slice(F.concat(side, f"far_{side}"), 1, count)
            for side in _NEIGHBOUR_WINDOW_FUNCTIONS
        }
    )
