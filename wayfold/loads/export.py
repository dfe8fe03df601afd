"""Export the archive in local time, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import LOCAL_OFFSET_S, format_month
from wayfold.operators.points import normalize_points, shift_timezone
from wayfold.sources.published import publishing


def export_local_points(
    raw: DataFrame, root: str, offset_s: int = LOCAL_OFFSET_S
) -> DataFrame:
    """Overwrite the export with all logger rows in local time, and return a monthly summary.

    ``root`` is a plain Parquet directory partitioned by ``local_month``. Rows without a valid
    timestamp go to the null partition. The summary is computed from the written data.
    """
    spark = raw.sparkSession
    points = shift_timezone(normalize_points(raw), offset_s).drop(
        "ts", "utc_s", "local_s"
    )
    points = points.withColumn("local_month", format_month("local_date"))
    with publishing(spark, root) as staging_path:
        # Rebalance to avoid small files while still splitting skewed months across tasks.
        points.hint("rebalance", "local_month").write.partitionBy(
            "local_month"
        ).parquet(staging_path)
    return (
        spark.read.schema(points.schema)
        .parquet(root)
        .groupBy("local_month")
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("local_ts").alias("first_local"),
            F.max("local_ts").alias("last_local"),
        )
    )
