import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    compute_repeat_masks,
    generate_text,
    split_on_whitespace,
)
from wayfold.llm import queries
from wayfold.llm.corpus import read_table
from wayfold.llm.decision_list import Condition, learn_rules
from wayfold.llm.quality import (
    apply_quality_rules,
    fit_quality_rules,
    with_text_statistics,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_statistics(text):
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeats = sum(compute_repeat_masks([words], 3)[0])
    counts = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeats > len(words)
    return *counts, len(lines) - len(set(lines)), n_repeats, failed


def test_statistics_match_reference_on_sample_corpus(spark, small_dir, small_texts):
    rows = collect_sorted_by_id(queries.quality_rules(spark, small_dir))
    assert [row[1:7] for row in rows] == list(map(plain_statistics, small_texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_statistics_match_reference_on_edge_cases_and_at_thresholds(spark):
    half_repeated = [f"{'echo ' * 30} {generate_text(1, n)}" for n in (29, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "x\n\n \nx\nx\r\n \n<😀>\n",
        *half_repeated,
    ]
    texts += [
        generate_text(2, 49),
        generate_text(2, 50),
        generate_text(3, 200_000, vocabulary=90),
    ]
    rows = collect_sorted_by_id(
        with_text_statistics(corpus(spark, texts)).select("doc_id", *BASE_COLUMNS)
    )
    assert [row[1:] for row in rows] == list(map(plain_statistics, texts))


def test_learns_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(3000) < 0.03))
    rule_masks = [
        np.all([cond.holds(features[cond.feature]) for cond in rule], axis=0)
        for rule in rules
    ]
    assert len(rules) <= 4 and (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99


def test_rules_generalize_to_held_out_labels_without_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    classified_df = apply_quality_rules(
        docs, fit_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = classified_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        held_out.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.98
    classified_df.where("kept").explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_first_matching_rule_sets_rejection_reason_despite_column_collisions(spark):
    rules = [(Condition("n_words", True, 70),), (Condition("n_words", True, 60),)]
    rows = [(1, generate_text(1, 71), "a", "b")] * 2
    rows += [
        (2, generate_text(1, 61), None, "c"),
        (None, generate_text(1, 60), "d", "e"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, N_WORDS string, words string"
    )
    classified_rows = collect_sorted_by_id(apply_quality_rules(docs, rules))
    actual = [(row.rejected_by, row.kept, row.words) for row in classified_rows]
    too_long = ("n_words > 70", False, "b")
    assert actual == [
        too_long,
        too_long,
        ("n_words > 60", False, "c"),
        (None, True, "e"),
    ]


def test_empty_input_and_no_usable_labels(spark):
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (1, 0)], "doc_id bigint, label int"
    )
    assert fit_quality_rules(corpus(spark, [generate_text(1, 60)] * 2), labels) == []
    empty_df = corpus(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_quality_rules(empty_df, labels)).count() == 0
    )
