"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small
from wayfold.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in a corpus table's schema, preserving their stored types."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(table_path(data_dir, name)).select(columns)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into tokens on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def split_normalised_words(text: Column | str) -> Column:
    """Lowercase A-Z and extract runs of ASCII letters, digits and non-ASCII characters."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    normalised = F.translate(F.coalesce(text, F.lit("")), uppercase, uppercase.lower())
    return F.regexp_extract_all(
        normalised, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def materialise_and_release_shuffle(df: DataFrame, step_name: str) -> DataFrame:
    """Materialise the result of a shuffle-heavy step and release its shuffle files immediately.

    By default, shuffle files remain until JVM garbage collection, so they accumulate on executor
    disks across consecutive steps. They are not needed once the result is materialised.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, step_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    All rows with a null ID are kept. Finding duplicates scans only the ID column, and only rows
    with a duplicate ID are aggregated.
    """
    counts = docs.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("chosen")
    deduplicated = duplicates.groupBy("row.doc_id").agg(max_row).select("chosen.*")
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash, returning ``text`` and a boolean ``label``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Null labels are ignored, and conflicting
    labels resolve to 1. Only sampled IDs are broadcast, so ``max_rows`` also bounds the broadcast.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col("label").cast("int") == 1).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")
