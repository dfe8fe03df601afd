"""Infer users' home and work locations from trips and stays, and summarise their commutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import (
    DAY_S,
    HOUR_S,
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    epoch_seconds,
)
from wayfold.functions.geo import CURRENT_POSITION, Position
from wayfold.operators.trips import TRIP_END_COLUMNS, TRIP_START_COLUMNS
from wayfold.scale.scratch import materialize


def infer_home_work_commutes(
    trips: DataFrame,
    stays: DataFrame,
    work_hours: tuple[int, int] = (9, 17),
    cells_per_degree: int = 100,
    offset_s: int = LOCAL_OFFSET_S,
) -> DataFrame:
    """Return home and work cells, commute count and commute averages for each user with a trip.

    Home is the most frequent cell among each day's first origin and last destination. Work is the
    non-home cell, if any, with the most dwell time during local ``work_hours``, Monday to Friday.
    Ties go to the lowest row, then column. A commute is a trip between the two in either direction.
    """

    def to_cell(coords: Position) -> Column:
        return F.struct(*grid.cell(cells_per_degree, coords, prefix=""))

    def to_local_seconds(timestamp: str) -> Column:
        return epoch_seconds(timestamp).cast("bigint") + offset_s

    endpoint_cells = {
        "origin": to_cell(TRIP_START_COLUMNS),
        "destination": to_cell(TRIP_END_COLUMNS),
    }
    columns = "user_id", "start_utc", "distance_km", "duration_s", *endpoint_cells
    trips = materialize(trips.withColumns(endpoint_cells).select(*columns), "trip-ends")
    daily_endpoints = F.array(
        F.min_by("origin", "start_utc"), F.max_by("destination", "start_utc")
    )
    home_candidates = (
        trips.groupBy("user_id", date_from_epoch_seconds(to_local_seconds("start_utc")))
        .agg(daily_endpoints.alias("cells"))
        .select("user_id", F.explode("cells").alias("cell"), F.lit(1).alias("weight"))
    )
    homes = _get_top_cell_per_user(home_candidates, "home")

    work_start, work_end = (F.lit(hour * HOUR_S) for hour in work_hours)
    arrival, departure = (
        F.pmod(to_local_seconds(name), DAY_S)
        for name in ("arrival_utc", "departure_utc")
    )
    work_overlap_s = F.least(departure, work_end) - F.greatest(arrival, work_start)
    work_candidates = (
        stays.filter(
            F.weekday(date_from_epoch_seconds(to_local_seconds("arrival_utc"))) < 5
        )
        .select(
            "user_id",
            to_cell(CURRENT_POSITION).alias("cell"),
            work_overlap_s.alias("weight"),
        )
        .join(homes, "user_id")
        .filter("weight > 0 AND cell != home")
    )
    places = homes.join(
        _get_top_cell_per_user(work_candidates, "work"), "user_id", "left"
    )

    is_commute = F.sort_array(F.array(*endpoint_cells)) == F.sort_array(
        F.array("home", "work")
    )
    cell_columns = (
        F.col(place)[axis].alias(f"{place}_{axis}")
        for place in ("home", "work")
        for axis in ("row", "col")
    )
    return (
        trips.join(places, "user_id")
        .groupBy("user_id", *cell_columns)
        .agg(
            F.count_if(is_commute).alias("n_commutes"),
            F.avg(F.when(is_commute, F.col("distance_km"))).alias("mean_km"),
            F.avg(F.when(is_commute, F.col("duration_s"))).alias("mean_duration_s"),
        )
    )


def _get_top_cell_per_user(candidates: DataFrame, output_col: str) -> DataFrame:
    totals = candidates.groupBy("user_id", "cell").agg((-F.sum("weight")).alias("rank"))
    return totals.groupBy("user_id").agg(
        F.min_by("cell", F.struct("rank", "cell")).alias(output_col)
    )
