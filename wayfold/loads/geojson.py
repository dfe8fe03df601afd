"""Export trips as newline-delimited GeoJSON features, split at the antimeridian per RFC 7946."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import CURRENT_POSITION, PREVIOUS_POSITION
from wayfold.operators.fixes import MAX_GAP_S, compute_fix_steps
from wayfold.operators.runs import merge_partial_runs, aggregate_partial_runs
from wayfold.operators.trips import is_trip_start
from wayfold.sources.published import publishing

_FEATURE_TEMPLATE = '{"type":"Feature","properties":%s,"geometry":{"type":"MultiLineString","coordinates":[[%s]]}}'
_FEATURE_SCHEMA = (
    "properties struct<user_id: string, start_utc: string>, "
    "geometry struct<coordinates: array<array<array<double>>>>"
)


def trip_features(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Build one ``feature`` per trip: a MultiLineString of its fixes, with user and time properties.

    Coordinates are concatenated per day first, so only partial aggregates are shuffled by user.
    """
    listagg_sql = "listagg(path) WITHIN GROUP (ORDER BY {}) AS path"
    steps = compute_fix_steps(points, max_gap_s).withColumn(
        "path", _format_path_coordinates()
    )
    partial_trips = aggregate_partial_runs(
        steps, is_trip_start(), F.expr(listagg_sql.format("utc_s"))
    )
    trips = merge_partial_runs(
        partial_trips, F.expr(listagg_sql.format("start_s"))
    ).filter("n_fixes > 1")
    properties = F.struct(
        F.col("user_id").cast("string").alias("user_id"),
        _format_iso_timestamp("start_s").alias("start_utc"),
        _format_iso_timestamp("end_s").alias("end_utc"),
    )
    return trips.select(
        F.format_string(_FEATURE_TEMPLATE, F.to_json(properties), "path").alias(
            "feature"
        )
    )


def export_trips_geojson(
    points: DataFrame, root: str, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Overwrite the export with trip features as text, and return a summary row per feature."""
    with publishing(points.sparkSession, root) as staging_path:
        trip_features(points, max_gap_s).write.text(staging_path)
    exported = points.sparkSession.read.text(root).toDF("feature")
    lines = F.col("parsed.geometry.coordinates")
    return exported.withColumn(
        "parsed", F.from_json("feature", _FEATURE_SCHEMA)
    ).select(
        F.col("parsed.properties.user_id").cast("bigint").alias("user_id"),
        F.col("parsed.properties.start_utc").cast("timestamp_ntz").alias("start_utc"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(F.flatten(lines)).cast("bigint").alias("n_positions"),
        "feature",
    )


def _format_iso_timestamp(seconds_col: str) -> Column:
    text = from_epoch_seconds(seconds_col).cast("string")
    return F.concat(F.translate(text, " ", "T"), F.lit("Z"))


def _format_path_coordinates() -> Column:
    """Format a fix's coordinates, first splitting the line if the step crosses the antimeridian."""

    def format_position(latitude: Column, longitude: Column) -> Column:
        pair = F.concat_ws(",", longitude.cast("string"), latitude.cast("string"))
        return F.concat(F.lit("["), pair, F.lit("]"))

    prev_latitude, prev_longitude, latitude, longitude = map(
        F.col, (*PREVIOUS_POSITION, *CURRENT_POSITION)
    )
    degrees_before = 180 - F.abs(prev_longitude)
    degrees_after = 180 - F.abs(longitude)
    fraction = F.zeroifnull(
        F.try_divide(degrees_before, degrees_before + degrees_after)
    )
    split_lat = prev_latitude + (latitude - prev_latitude) * fraction
    split_lon = F.sign(prev_longitude) * 180
    split = F.concat(
        format_position(split_lat, split_lon),
        F.lit("],["),
        format_position(split_lat, -split_lon),
    )
    split = F.when(F.abs(longitude - prev_longitude) > 180, split)
    return F.concat_ws(
        ",", F.when(~is_trip_start(), ""), split, format_position(latitude, longitude)
    )
