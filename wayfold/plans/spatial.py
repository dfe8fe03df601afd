"""Spatial analysis jobs: point density, origin-destination flows and mobility range."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import spatial
from wayfold.operators.trips import trips
from wayfold.plans.common_sql import FIXES_CTES, km
from wayfold.plans.inputs import read_archive_points


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes, users and user-days per grid cell at resolutions from 1 to 0.001 degrees."""
    return spatial.grid_heatmap(read_archive_points(spark, data_dir))


GRID_HEATMAP_SQL = f"""
WITH {FIXES_CTES}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_row,
       floor(longitude * cells_per_degree)::BIGINT AS cell_col, count(*) AS n_fixes,
       count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, local_date)) AS n_user_days
FROM (SELECT *, unnest([1, 10, 100, 1000]) AS cells_per_degree FROM fixes) GROUP BY ALL
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, mean distance and mean duration per origin-destination cell pair."""
    return spatial.origin_destination_flows(trips(read_archive_points(spark, data_dir)))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH {FIXES_CTES}
SELECT floor(start_latitude * 100)::BIGINT AS from_row,
       floor(start_longitude * 100)::BIGINT AS from_col,
       floor(end_latitude * 100)::BIGINT AS to_row, floor(end_longitude * 100)::BIGINT AS to_col,
       count(*) AS n_trips, count(DISTINCT user_id) AS n_users,
       avg(distance_km) AS mean_km, avg(duration_s) AS mean_duration_s
FROM trips GROUP BY ALL
"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of grid cells in the trip graph to identify travel hubs."""
    return spatial.compute_cell_page_rank(trips(read_archive_points(spark, data_dir)))


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's RMS and maximum distance from the centroid of their fixes."""
    return spatial.radius_of_gyration(read_archive_points(spark, data_dir))


RADIUS_OF_GYRATION_SQL = f"""
WITH {FIXES_CTES},
means AS (
    SELECT user_id, avg(cos(radians(latitude)) * cos(radians(longitude))) AS x,
           avg(cos(radians(latitude)) * sin(radians(longitude))) AS y,
           avg(sin(radians(latitude))) AS z,
           if(sqrt(x * x + y * y + z * z) < 1e-9, NULL, degrees(atan2(z, sqrt(x * x + y * y))))
               AS centre_latitude,
           degrees(atan2(y, x)) AS centre_longitude
    FROM fixes GROUP BY user_id
)
SELECT user_id, count(*) AS n_fixes,
       if(sqrt(avg(km * km)) < 0.001, 0, sqrt(avg(km * km))) AS radius_km,
       if(max(km) < 0.001, 0, max(km)) AS max_km
FROM (SELECT user_id, {km("centre_", "")} AS km FROM fixes JOIN means USING (user_id))
GROUP BY user_id
"""
