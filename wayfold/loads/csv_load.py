"""Load logger CSV lines into a point table, with a quarantine table and an audit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.geo import is_valid_position
from wayfold.operators.points import normalize_points
from wayfold.scale.scratch import cached
from wayfold.scale.skew import broadcast_if_small
from wayfold.sources import logger_csv
from wayfold.sources.stored import StoredTable
from wayfold.sources.tables import NUMERIC_FIELDS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a normalised point and assign the first matching ``outcome``."""
    rejected_files = logger_csv.refused_files(lines).withColumn("refused", F.lit(True))
    outcome = (
        F.when(F.col("refused"), "bad_header")
        .when(~logger_csv.is_data_line(), "skipped")
        .when(~logger_csv.is_well_formed(), "malformed")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(~is_valid_position().eqNullSafe(True), "bad_position")
        .when(F.col("serial_day").isNull() | F.col("utc_s").isNull(), "bad_time")
        .otherwise("loaded")
    )
    flagged = lines.join(broadcast_if_small(rejected_files), "file_id", "left")
    parsed = logger_csv.with_point_fields(flagged)
    return normalize_points(parsed).withColumn("outcome", outcome).drop("refused")


class CsvLoad:
    """Incremental CSV load into typed ``points``, a ``quarantine`` of bad lines and a ``ledger``.

    The ledger holds line counts per file and outcome. It is written last, so any file it lists is
    fully loaded. Partial output from an interrupted load is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.points = StoredTable(spark, f"{root}/points")
        self.quarantine = StoredTable(spark, f"{root}/quarantine")
        self.ledger = StoredTable(spark, f"{root}/ledger")

    def load(self, lines: DataFrame) -> DataFrame:
        """Load the files that are not yet in the ledger, and return the ledger.

        ``lines`` must contain complete files as ``file_id``, ``line_no`` and ``raw_line``, e.g. from
        :func:`wayfold.sources.logger_csv.read_lines`.
        """
        if self.ledger.exists():
            lines = lines.join(self.ledger.read(), "file_id", "anti")
        batch_id = self._completed_loads() + 1
        outcome = F.col("outcome")
        with cached(classify_lines(lines)) as classified:
            valid = classified.filter(outcome == "loaded")
            self.points.append(
                valid.select("file_id", "line_no", *NUMERIC_FIELDS, "ts"), batch_id
            )
            invalid = classified.filter(~outcome.isin("loaded", "skipped"))
            self.quarantine.append(
                invalid.select("file_id", "line_no", "raw_line", outcome), batch_id
            )
            counts = classified.groupBy("file_id", outcome).agg(
                F.count("*").alias("n_lines")
            )
            self.ledger.append(counts, batch_id)
        return self.ledger.read()

    def _completed_loads(self) -> int:
        return self.ledger.last_batch_id() or 0
