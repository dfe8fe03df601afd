"""Jobs that analyse where users spend time, at named places or inferred locations."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import commutes, places, stays, trips
from wayfold.plans.common_sql import FIXES_CTES, VALID_POSITION_PREDICATE, km
from wayfold.plans.inputs import read_archive_points
from wayfold.sources.tables import read_table


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points, where a user remained within 200 metres for at least 20 minutes."""
    return stays.stay_points(read_archive_points(spark, data_dir))


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three grid cells by dwell time, such as home and work."""
    return stays.frequent_locations(stay_points(spark, data_dir))


def home_work_commutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home and work grid cells and the commute between them."""
    points_df = read_archive_points(spark, data_dir)
    return commutes.infer_home_work_commutes(
        trips.trips(points_df), stays.stay_points(points_df)
    )


def stay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find popular locations by density-based clustering of all users' stay points."""
    return stays.cluster_stays(stay_points(spark, data_dir))


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fix with the nearest named place within 1 km, if any."""
    places_df = read_table(spark, data_dir, "places")
    return places.nearest_place(read_archive_points(spark, data_dir), places_df)


NEAREST_PLACE_SQL = f"""
WITH {FIXES_CTES},
nearest AS (
    SELECT user_id, ts, place_id, place_name, 1000 * {km("f.", "p.")} AS distance_m
    FROM fixes f JOIN (FROM places WHERE {VALID_POSITION_PREDICATE}) p ON abs(f.latitude - p.latitude) < 0.01
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY distance_m, place_id) = 1
)
SELECT user_id, ts AS utc_ts, place_id, place_name, distance_m
FROM fixes LEFT JOIN nearest USING (user_id, ts)
"""


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's entry and exit times for the circular geofence of each named place."""
    places_df = read_table(spark, data_dir, "places")
    return places.place_visits(read_archive_points(spark, data_dir), places_df)


# Spatial join that matches each row (alias f) to the places (alias p) whose geofence contains it.
PLACE_RADIUS_JOIN = f"""
JOIN (FROM places WHERE {VALID_POSITION_PREDICATE} AND isfinite(radius_m) AND radius_m > 0) p
  ON abs(f.latitude - p.latitude) * 111000 <= radius_m AND 1000 * {km("f.", "p.")} <= radius_m"""

PLACE_VISITS_SQL = f"""
WITH {FIXES_CTES},
inside AS (
    SELECT user_id, place_id, ts, run,
           fix_no - row_number() OVER (PARTITION BY user_id, place_id ORDER BY ts) AS n_outside
    FROM (SELECT *, count_if(NOT joined) OVER (PARTITION BY user_id ORDER BY ts) AS run
          FROM fixes) f
    {PLACE_RADIUS_JOIN}
)
SELECT user_id, place_id, min(ts) AS enter_utc, max(ts) AS exit_utc, count(*) AS n_fixes
FROM inside GROUP BY user_id, place_id, run, n_outside
"""
