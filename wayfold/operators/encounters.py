"""Find spatiotemporal contacts between users and the connected groups they form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import CURRENT_POSITION, haversine_m, position
from wayfold.operators.fixes import build_daily_tracks, has_user_and_valid_position
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.graphs import connected_components
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import find_hot_keys, lookup_join, tiled_join

# Bucket sizes as multiples of the contact thresholds. Larger buckets replicate fewer fixes but
# produce more out-of-range candidate pairs.
_SPATIAL_BUCKET_FACTOR = 6
_TIME_BUCKET_FACTOR = 3

_CONTACT_FIX_COLUMNS = [*USER_DAY_KEYS, "utc_s", *CURRENT_POSITION]


def find_contacts(
    points: DataFrame,
    within_m: float = 50.0,
    within_s: int = 60,
    fold_rests: bool = False,
) -> DataFrame:
    """Return each pair of nearby fixes from different users once.

    The time and date come from the fix with the lower user id. Fixes are bucketed by space and
    time. Each is replicated to every bucket in range, looking only forward in time, and joined to
    the fixes in those buckets. Hot buckets are tiled to mitigate skew.

    With ``fold_rests``, a stationary user is downsampled to two fixes per ``within_s``. This finds
    the same user pairs from far fewer pairs of fixes.
    """
    side_m = _SPATIAL_BUCKET_FACTOR * within_m
    slot_s = _TIME_BUCKET_FACTOR * max(within_s, 1)

    def to_time_slot(seconds: Column) -> Column:
        return F.floor(seconds / slot_s)

    utc_s = F.col("utc_s")
    user = F.col("user_id")
    other_user = F.col("other_user_id")
    bucket_key = F.xxhash64(
        grid.cube(grid.to_cartesian(), side_m), to_time_slot(utc_s)
    ).alias("bucket")
    fixes = (
        _downsample_stationary_fixes(build_daily_tracks(points), within_s)
        if fold_rests
        else build_daily_tracks(points)
    )
    fixes = fixes.withColumn("point", grid.to_cartesian())
    other_fixes = fixes.select(
        bucket_key,
        *(F.col(name).alias(f"other_{name}") for name in _CONTACT_FIX_COLUMNS),
    )
    replicated_fixes = (
        grid.explode_nearby_cubes(fixes, "point", side_m, within_m)
        .withColumn(
            "slot",
            F.explode(F.sequence(to_time_slot(utc_s), to_time_slot(utc_s + within_s))),
        )
        .select(F.xxhash64("cube", "slot").alias("bucket"), *_CONTACT_FIX_COLUMNS)
    )
    hot_buckets = find_hot_keys(
        points.filter(has_user_and_valid_position()), [bucket_key]
    )

    # Fixes in the same second match in both directions, so keep only the lower user id's match.
    is_user_a = user < other_user
    time_diff_s = F.col("other_utc_s") - utc_s
    in_time_range = time_diff_s.between(F.when(is_user_a, 0).otherwise(1), within_s)
    distance = haversine_m(CURRENT_POSITION, position("other_"))

    def get_user_a_column(name: str) -> Column:
        return (
            F.when(is_user_a, F.col(name)).otherwise(F.col(f"other_{name}")).alias(name)
        )

    return (
        tiled_join(replicated_fixes, other_fixes, ["bucket"], hot_buckets)
        .filter((user != other_user) & in_time_range & (distance <= within_m))
        .select(
            F.least(user, other_user).alias("user_a"),
            F.greatest(user, other_user).alias("user_b"),
            get_user_a_column("local_date"),
            get_user_a_column("utc_s"),
            distance.alias("distance_m"),
        )
    )


def _downsample_stationary_fixes(fixes: DataFrame, within_s: int) -> DataFrame:
    """Keep each user's first and last fix per position and ``within_s`` interval.

    Any fix within ``within_s`` of a dropped fix is also within ``within_s`` of one of these two.
    """
    window = Window.partitionBy(
        *USER_DAY_KEYS, F.floor(F.col("utc_s") / max(within_s, 1)), *CURRENT_POSITION
    )
    is_endpoint = F.col("utc_s").isin(
        F.min("utc_s").over(window), F.max("utc_s").over(window)
    )
    return fixes.withColumn("is_end", is_endpoint).filter("is_end").drop("is_end")


def user_encounters(contacts: DataFrame) -> DataFrame:
    """Return the contact count, time span and minimum distance per user pair and day."""
    return contacts.groupBy("user_a", "user_b", "local_date").agg(
        F.count("*").alias("n_contacts"),
        from_epoch_seconds(F.min("utc_s")).alias("first_utc"),
        from_epoch_seconds(F.max("utc_s")).alias("last_utc"),
        F.min("distance_m").alias("min_distance_m"),
    )


def assign_encounter_groups(points: DataFrame, contacts: DataFrame) -> DataFrame:
    """Assign every user with a fix to a connected component of the contact graph.

    ``group_id`` is the lowest user id in the component.
    """
    user_pairs = materialize(contacts.select("user_a", "user_b").distinct(), "partners")
    components = connected_components(user_pairs.toDF("src", "dst")).toDF(
        "user_id", "root"
    )
    groups = components.groupBy("root").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    partner_counts = (
        user_pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_partners"))
    )
    members = lookup_join(components, groups, ["root"]).join(partner_counts, "user_id")
    users = (
        points.filter(has_user_and_valid_position())
        .groupBy("user_id")
        .agg(F.count("utc_s").alias("n_timed"))
    )
    return (
        users.filter(F.col("n_timed") > 0)
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.zeroifnull("n_partners").alias("n_partners"),
        )
    )
