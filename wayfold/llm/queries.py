"""Queries that run each operator on a data directory's full tables, with one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.corpus import split_normalised_words, read_table, split_on_whitespace
from wayfold.llm.decontamination import find_contamination
from wayfold.llm.html_extraction import extract_main_text
from wayfold.llm.licenses import scan_licenses
from wayfold.llm.mixing import mix_sources
from wayfold.llm.near_dedup import cluster_near_duplicates
from wayfold.llm.quality import apply_quality_rules, fit_quality_rules
from wayfold.llm.substring_dedup import remove_repeated_passages
from wayfold.llm.suffix_array_dedup import remove_repeated_bytes
from wayfold.llm.token_counts import PrefixCounter, count_tokens
from wayfold.llm.toxicity import fit_toxicity, score_toxicity
from wayfold.scale.ordering import with_row_number

SOURCE_WEIGHTS = [3, 1, 2]
MIX_SCALE = 1.5
REPEAT_WORDS = 35
TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# Phrases for which every occurrence is reported, mapped to their license labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def held_out() -> Column:
    """Flag the 25% of documents whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a model trained on the ``toxic`` labels that are not held out."""
    train_labels = labels.filter(~held_out()).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return score_toxicity(docs, fit_toxicity(docs, train_labels))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix to 150% of the word count, cycling weights 3, 1, 2 over sorted sources (nulls last)."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    weight_index = ((F.col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = with_row_number(sources, ["unnamed", "source"], "number")
    weights = weights.withColumn("weight", F.get(F.lit(SOURCE_WEIGHTS), weight_index))
    return mix_sources(docs, weights, MIX_SCALE, max_copies=2)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.8 on word bigrams."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rules on the quality labels and report each document's statistics and filter result."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of fixed phrase matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)
    phrase_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scanned.select(
        "doc_id",
        F.size(split_normalised_words("text")).cast("bigint").alias("n_words"),
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(phrase_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and report counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    digest = F.sha2(F.array_join(split_on_whitespace("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4096-token context limit."""
    counter = PrefixCounter.load(TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag the held-out documents."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report counts and a hash of the remaining bytes."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
