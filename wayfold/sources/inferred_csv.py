"""Export points as well-formed CSV and read them back with schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from wayfold.functions.clock import is_time_of_day, parse_date
from wayfold.sources.logger_csv import HEADER
from wayfold.sources.tables import POINT_FIELDS

# Standard quoting and no trimming: a round trip must not make padded dates or times valid.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_points_csv(raw_df: DataFrame, path: str) -> None:
    """Write logger rows to a new directory as CSV with headers; nulls become empty fields."""
    raw_df.select(*POINT_FIELDS).toDF(*HEADER).write.csv(path, **_CSV_OPTIONS)


def read_points_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read points from CSV, matching columns by header name in any order and inferring types.

    Invalid dates and times become null, and any time component is dropped from dates. Set
    ``multi_line`` if quoted fields may contain line breaks; each file is then read by one task.
    """
    options = {**_CSV_OPTIONS, "multiLine": multi_line, "enforceSchema": False}
    inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
    # Inference would add today's date to time-only values and accept dates such as 2023-1-5, so
    # read all non-numeric columns as strings.
    schema = StructType()
    for field in inferred_schema:
        is_numeric = isinstance(field.dataType, NumericType)
        schema.add(field.name, field.dataType if is_numeric else StringType())

    column_mapping = zip(HEADER, POINT_FIELDS.items())
    raw_df = spark.read.csv(path, schema=schema, **options).select(
        *(
            F.col(csv_name).try_cast(data_type).alias(name)
            for csv_name, (name, data_type) in column_mapping
        )
    )
    return raw_df.withColumns(
        {
            "utc_date": parse_date("utc_date").cast("string"),
            "utc_time": F.when(is_time_of_day("utc_time"), F.col("utc_time")),
        }
    )
