import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    apply_random_edits,
    generate_text,
)
from wayfold.llm import queries
from wayfold.llm.corpus import sample_labelled_docs, read_table
from wayfold.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic placeholders for toxic language.
TOXIC_WORDS = ["grelk", "snorf", "blagh", "Vexnit"]
LABELS_SCHEMA = "doc_id bigint, label int"


def insulting(seed):
    words = generate_text(seed, 100, vocabulary=800).split()
    rng = random.Random(seed)
    for position in rng.sample(range(100), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [apply_random_edits(insulting(0), seed, 1) for seed in range(200)]
    toxic = [*map(insulting, range(60)), *near_duplicates]
    non_toxic = [generate_text(seed, 100, vocabulary=800) for seed in range(100, 400)]
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic))) for n in range(560)], LABELS_SCHEMA
    )
    return fit_toxicity(corpus(spark, toxic + non_toxic), labels)


def test_classifies_held_out_multilingual_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_df = queries.toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    baseline = collect_sorted_by_id(queries.with_toxicity(docs, labels))
    assert baseline == collect_sorted_by_id(
        queries.with_toxicity(docs, labels.withColumn("toxic", flipped))
    )


def test_scores_full_text_without_bias_from_training_near_duplicates(spark, model):
    long_text = generate_text(999, 100_000, vocabulary=800)
    sanitized = " ".join(
        word for word in insulting(0).split() if word not in TOXIC_WORDS
    )
    non_toxic = [
        *EDGE_CASE_TEXTS,
        long_text,
        sanitized,
        *(generate_text(n, 100, 800) for n in range(500, 520)),
    ]
    toxic = [f"{long_text} {' '.join(TOXIC_WORDS)}", insulting(700).upper()]
    toxic += map(insulting, range(600, 620))
    rows = collect_sorted_by_id(score_toxicity(corpus(spark, non_toxic + toxic), model))
    assert [row.predicted for row in rows] == [0] * len(non_toxic) + [1] * len(toxic)
    assert all(0 <= row.score <= 1 for row in rows)


def test_flags_toxic_passage_in_long_text_but_not_isolated_words(spark):
    def generate_with_toxic_words(seed, n_words, positions):
        words = generate_text(seed, n_words, vocabulary=800).split()
        for i, position in enumerate(positions, seed):
            words[position] = TOXIC_WORDS[i % len(TOXIC_WORDS)]
        return " ".join(words)

    non_toxic = [
        generate_with_toxic_words(n, 100, [50] if n % 51 == 0 else [])
        for n in range(100, 600)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(560)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        corpus(spark, [*map(insulting, range(60)), *non_toxic]), labels
    )

    long_text = generate_with_toxic_words(999, 20_000, [])
    passage = generate_with_toxic_words(700, 100, [5, 45, 90])
    sparse_toxic_text = generate_with_toxic_words(
        999, 20_000, range(1000, 20_000, 4000)
    )
    texts = [
        long_text,
        sparse_toxic_text,
        passage,
        f"{long_text} {passage}",
        f"{passage} {long_text}",
    ]
    rows = collect_sorted_by_id(score_toxicity(corpus(spark, texts), model))
    assert [row.predicted for row in rows] == [0, 0, 1, 1, 1]

    window_cases = pa.array(
        [
            generate_with_toxic_words(999, 100, positions)
            for positions in ([15], [15, 16], [19, 20])
        ]
    )
    single_word, on_boundary, within_window = (
        model.dictionaries.savings(window_cases) > 0
    ).argmin(axis=1)
    assert (
        on_boundary == pytest.approx(within_window, abs=1)
        and on_boundary >= single_word + 4
    )


def test_handles_duplicates_null_ids_threshold_ties_and_column_collisions(spark, model):
    rows = [(1, "same", "x"), (1, "same", "x"), (None, "same", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    [score] = {row.score for row in score_toxicity(docs, model).collect()}
    assert [row.predicted for row in score_toxicity(docs, model, score).collect()] == [
        1,
        1,
        1,
    ]


def test_training_sample_respects_max_rows(spark):
    labels = spark.createDataFrame(
        [(n % 50, n % 3 or None) for n in range(99)], LABELS_SCHEMA
    )
    assert (
        sample_labelled_docs(corpus(spark, ["text"] * 20), labels, max_rows=7).count()
        == 7
    )


def test_empty_input_and_no_labels(spark):
    model = fit_toxicity(corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(corpus(spark, []), model).count() == 0
    assert score_toxicity(corpus(spark, [insulting(1)]), model).first().predicted == 0
