"""Jobs that compare tracks: user encounters and daily track similarity."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import encounters, similarity
from wayfold.plans.common_sql import FIXES_CTES, km
from wayfold.plans.inputs import read_archive_points


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with fixes within 50 metres and one minute of each other, per day."""
    return encounters.user_encounters(
        encounters.find_contacts(read_archive_points(spark, data_dir))
    )


USER_ENCOUNTERS_SQL = f"""
WITH {FIXES_CTES}
SELECT a.user_id AS user_a, b.user_id AS user_b, a.local_date, count(*) AS n_contacts,
       min(a.ts) AS first_utc, max(a.ts) AS last_utc, min(1000 * {km("a.", "b.")}) AS min_distance_m
FROM (SELECT *, floor(epoch(ts) / 60) + unnest([-1, 0, 1]) AS near_minute FROM fixes) a
JOIN fixes b ON floor(epoch(b.ts) / 60) = near_minute AND a.user_id < b.user_id
WHERE abs(date_diff('second', a.ts, b.ts)) <= 60 AND 1000 * {km("a.", "b.")} <= 50
GROUP BY ALL
"""


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of the encounter graph."""
    points = read_archive_points(spark, data_dir)
    return encounters.assign_encounter_groups(
        points, encounters.find_contacts(points, fold_rests=True)
    )


ENCOUNTER_GROUPS_SQL = f"""
WITH RECURSIVE {FIXES_CTES},
partners AS MATERIALIZED (
    SELECT DISTINCT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS partner
    FROM ({USER_ENCOUNTERS_SQL})
),
reached(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM fixes
    UNION
    SELECT reached.user_id, partner FROM reached JOIN partners ON partners.user_id = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM partners WHERE partners.user_id = reached.user_id) AS n_partners
FROM reached GROUP BY user_id
"""


def similar_day_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of user-days whose grid cells have a Jaccard similarity of at least 0.5."""
    return similarity.similar_day_tracks(read_archive_points(spark, data_dir))


SIMILAR_DAY_TRACKS_SQL = f"""
WITH {FIXES_CTES},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, local_date) AS size
    FROM (SELECT DISTINCT user_id, local_date, floor(latitude * 500)::BIGINT AS cell_row,
                          floor(longitude * 500)::BIGINT AS cell_col FROM fixes)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, a.local_date AS date_a, b.user_id AS user_b, b.local_date AS date_b,
       count(*) AS n_shared, a.size + b.size - n_shared AS n_union, n_shared / n_union AS jaccard
FROM cells a JOIN cells b USING (cell_row, cell_col)
WHERE (a.user_id, a.local_date) < (b.user_id, b.local_date)
GROUP BY 1, 2, 3, 4, a.size, b.size HAVING 2 * n_shared >= n_union
"""
