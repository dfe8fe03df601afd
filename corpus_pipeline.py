"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``labels`` and ``benchmark`` tables. Its output is written to Parquet and passed to the next
stage as ``docs``. Every stage except the last returns the same columns as its input.

All stages return an empty table for empty input, process texts without truncation, and pass extra
columns through regardless of their names. From the second stage on, rows are deduplicated by id,
keeping the lexicographically greatest text. Rows with a null id or no words are never treated as
duplicates, and the last stage excludes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.corpus import read_table, materialise_and_release_shuffle
from wayfold.llm.decontamination import drop_contaminated
from wayfold.llm.mixing import repeat_documents
from wayfold.llm.near_dedup import drop_near_duplicates
from wayfold.llm.queries import REPEAT_WORDS, build_standard_mix, with_toxicity
from wayfold.llm.substring_dedup import remove_repeated_passages


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing other columns in a struct so operators cannot overwrite them."""
    extra_columns = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", extra_columns.alias("others"))


def _unpack_extra_columns(docs: DataFrame) -> DataFrame:
    row = F.col("others").withField("text", F.col("text"))
    return docs.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    scored = with_toxicity(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _unpack_extra_columns(scored.filter("predicted = 0"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents that lose every word."""
    cleaned = remove_repeated_passages(_pack_extra_columns(docs), REPEAT_WORDS)
    cleaned = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("others.n_chars")
        )
        cleaned = cleaned.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(cleaned)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice using the standard mix, numbering copies in ``copy_no``."""
    return repeat_documents(docs, build_standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_and_release_shuffle(stage(spark, docs, sf_dir), name)
    return docs
