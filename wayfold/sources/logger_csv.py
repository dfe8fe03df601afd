"""Read logger CSV files with an explicit schema and per-file header validation.

Files are read as text and parsed with column expressions. Spark's built-in CSV reader fails the
whole scan on one invalid header and cannot distinguish missing fields from empty ones. Here an
invalid file is rejected individually, and a malformed line never affects other lines. Large files
are split across tasks as usual.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfold.functions.columns import finite
from wayfold.scale.ordering import preceding_frame
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small
from wayfold.sources.tables import MEASUREMENT_FIELDS, POINT_FIELDS

logger = logging.getLogger(__name__)

# Expected header of a logger file, in the same order as the point fields.
HEADER = (
    "UserID",
    "Latitude",
    "Longitude",
    "AllZero",
    "Altitude",
    "Timestamp",
    "Date",
    "Time",
)

# Possessive quantifiers prevent backtracking, keeping match time linear in line length.
_HEADER_LINE_PATTERN = (
    r"(?i)\A" + ",".join(f' *+(?:{name}|" *+{name} *+") *+' for name in HEADER) + r"\z"
)
_FIELD_AFTER_COMMA_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'
_WELL_FORMED_FIELD_PATTERN = r'(?: *+"[^"]*+" *+|[^,"]*+)'
_WELL_FORMED_LINE_PATTERN = (
    r"\A" + ",".join([_WELL_FORMED_FIELD_PATTERN] * len(HEADER)) + r"\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_FLOAT_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fast path: most lines contain only these characters and need no unquoting or pre-cast validation.
_PLAIN_LINE_PATTERN = r"\A[-+.,:0-9]*+\z"


@dataclass(frozen=True)
class CsvPoints:
    """The result of reading a directory of logger files. ``file_id`` is the file path."""

    points: DataFrame
    """``file_id`` and the point fields of every data line of the accepted files."""

    refused_files: DataFrame
    """The ``file_id`` of every file rejected because its first line is not the expected header."""


def is_header() -> Column:
    """Check whether ``raw_line`` matches the header, ignoring case."""
    return F.col("raw_line").rlike(_HEADER_LINE_PATTERN)


def is_data_line() -> Column:
    """Check whether ``raw_line`` is neither blank nor a header."""
    return (F.trim("raw_line") != "") & ~is_header()


def is_well_formed() -> Column:
    """Check whether ``raw_line`` has exactly eight fields, with quotes only around whole fields."""
    return F.col("raw_line").rlike(_WELL_FORMED_LINE_PATTERN)


def _try_cast_field(raw_value: Column, data_type: str) -> Column:
    is_non_empty = raw_value != ""
    if data_type == "string":
        return F.when(is_non_empty, raw_value)
    is_parseable = F.col("_plain") | raw_value.rlike(
        _FLOAT_PATTERN if data_type == "double" else _INTEGER_PATTERN
    )
    return F.when(is_non_empty & is_parseable, raw_value.try_cast(data_type))


def with_point_fields(lines: DataFrame) -> DataFrame:
    """Add point fields parsed from ``raw_line``; missing, empty or invalid values become null."""
    line = F.col("raw_line")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    unquoted_fields = F.transform(raw_fields, lambda field: F.btrim(field, F.lit(' "')))
    fields = F.when(F.col("_plain"), F.split(line, ",", len(HEADER) + 1)).otherwise(
        unquoted_fields
    )
    typed_cols = {
        name: _try_cast_field(F.get("_fields", index), data_type)
        for index, (name, data_type) in enumerate(POINT_FIELDS.items())
    }
    return (
        lines.withColumn("_plain", line.rlike(_PLAIN_LINE_PATTERN))
        .withColumn("_fields", fields)
        .withColumns(typed_cols)
        .withColumns({name: finite(name) for name in MEASUREMENT_FIELDS})
        .drop("_plain", "_fields")
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` of files whose lowest ``line_no`` is not the header; warn if any."""
    first_header_line_no = F.min(F.when(is_header(), F.col("line_no")))
    starts_with_header = first_header_line_no.eqNullSafe(F.min("line_no"))
    files = lines.groupBy("file_id").agg(starts_with_header.alias("accepted"))
    rejected_files = materialize(
        files.filter(~F.col("accepted")).select("file_id"), "refused-files"
    )
    if n_rejected := rejected_files.count():
        report_dir = rejected_files.inputFiles()[0].rpartition("/")[0]
        logger.warning(
            "Refused %d CSV files that do not begin with the header, such as %s. Full list: %s",
            n_rejected,
            rejected_files.agg(F.max("file_id")).first()[0],
            report_dir,
        )
    return rejected_files


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with their file path and the byte offset of their input split."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.expr(r"trim(TRAILING '\r' FROM value)").alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files under ``path`` as ``file_id`` (file path), 1-based ``line_no`` and ``raw_line``."""
    lines = _scan(spark, path).withColumn("read_no", F.monotonically_increasing_id())
    n_preceding_lines = F.sum("n_lines").over(
        preceding_frame(Window.partitionBy("file_id").orderBy("split"))
    )
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("n_lines"), F.min("read_no").alias("first"))
        .select(
            "file_id",
            "split",
            (F.zeroifnull(n_preceding_lines) + 1 - F.col("first")).alias("shift"),
        )
    )
    split_offsets = broadcast_if_small(materialize(split_offsets, "file-splits"))
    line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
    return lines.join(split_offsets, ["file_id", "split"]).select(
        "file_id", line_no, "raw_line"
    )


def read_points_csv(spark: SparkSession, path: str) -> CsvPoints:
    """Read the logger files under ``path``. Malformed lines are kept as rows with nulls."""
    lines = _scan(spark, path)
    first_split_lines = lines.filter(F.col("split") == 0)
    rejected_files = refused_files(
        first_split_lines.withColumn("line_no", F.monotonically_increasing_id())
    )
    data_lines = lines.join(
        broadcast_if_small(rejected_files), "file_id", "anti"
    ).filter(is_data_line())
    return CsvPoints(
        with_point_fields(data_lines).select("file_id", *POINT_FIELDS), rejected_files
    )
