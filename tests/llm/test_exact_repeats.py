"""Tests for suffix automaton and suffix array substring deduplication and their shared sharding."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    compute_repeat_masks,
    apply_random_edits,
    generate_text,
    mask_to_spans,
    split_on_whitespace,
)
from wayfold.llm import queries, repeats
from wayfold.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages
from wayfold.llm.suffix_array_dedup import remove_repeated_bytes, build_suffix_array

NOTICE = generate_text(1, 30)
LONG = generate_text(2, 120_000)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        f"{generate_text(seed, seed % 23)}\n{NOTICE}  {generate_text(-seed, seed % 7)}"
        for seed in range(10, 90)
    ),
    *(generate_text(seed, 200, vocabulary=2) for seed in range(5)),
    *(apply_random_edits(generate_text(3, 90), seed, 4) for seed in range(6)),
    "echo " * 9000,
    "é" * 300,
    f"{LONG} {LONG[5000:5300]}",
]
DEDUP_FUNCTIONS = [remove_repeated_passages, remove_repeated_bytes]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=70),
    st.integers(1, 80),
    st.sampled_from([1, 900_000]),
)
def test_suffix_array_is_sorted_up_to_depth(symbols, depth, scale):
    suffix_array = build_suffix_array(
        np.array(symbols, np.int64) * scale, depth
    ).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 2))), st.text("abc")
)
def test_matching_statistics_return_longest_repeated_substring_lengths(passages, text):
    def count_occurrences(substring):
        return sum(
            n * passage.startswith(substring, i)
            for passage, n in passages
            for i in range(len(passage))
        )

    automaton = SuffixAutomaton.of(
        [passage for passage, _ in passages], [n for _, n in passages]
    )
    assert list(automaton.matching_statistics(text)) == [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("route", [{}, {"max_broadcast_bytes": 0, "shard_bytes": 400}])
def test_remove_repeated_passages_matches_brute_force(spark, route):
    tokenised = [tuple(split_on_whitespace(text)) for text in TEXTS]
    rows = collect_sorted_by_id(
        remove_repeated_passages(corpus(spark, TEXTS), 12, **route)
    )
    assert len(rows) == len(TEXTS)
    for row, text, words, mask in zip(
        rows, TEXTS, tokenised, compute_repeat_masks(tokenised, 12)
    ):
        assert (row.n_words, row.n_removed, row.spans) == (
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert split_on_whitespace(row.text) == [
            word for word, removed in zip(words, mask) if not removed
        ]
        assert any(mask) or row.text == text


@pytest.mark.parametrize("width, shard_bytes", [(60, 400), (1, 1 << 19)])
def test_remove_repeated_bytes_matches_brute_force(spark, width, shard_bytes):
    texts = TEXTS if width > 1 else EDGE_CASE_TEXTS
    encoded = [(text or "").encode() for text in texts]
    rows = collect_sorted_by_id(
        remove_repeated_bytes(corpus(spark, texts), width, shard_bytes)
    )
    for row, doc_bytes, mask in zip(
        rows, encoded, compute_repeat_masks(encoded, width), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.spans) == (
            len(doc_bytes),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.kept_bytes == bytes(
            byte for byte, removed in zip(doc_bytes, mask) if not removed
        )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    texts = [
        f"{generate_text(seed, 9)} {NOTICE} {generate_text(seed + 9000, 9)}"
        for seed in range(1500)
    ]
    shards = repeats.find_candidates(corpus(spark, texts), "word", 12, 4000).shards()
    sizes = shards.groupBy("shard").agg(F.sum(F.length("text")).alias("size"))
    assert sizes.agg(F.max("size")).first()[0] < 4 * 4000


def test_substring_dedup_digests_match_on_sample_corpus(spark, small_dir, small_texts):
    tokenised = [tuple(split_on_whitespace(text)) for text in small_texts]
    rows = collect_sorted_by_id(queries.substring_dedup(spark, small_dir))
    for row, words, mask in zip(
        rows, tokenised, compute_repeat_masks(tokenised, 35), strict=True
    ):
        deduped = " ".join(
            word for word, removed in zip(words, mask) if not removed
        ).encode()
        assert row[1:] == (len(words), sum(mask), sha256(deduped).hexdigest())


def test_suffix_array_dedup_digests_match_on_sample_corpus(
    spark, small_dir, small_texts
):
    encoded = [text.encode() for text in small_texts]
    rows = collect_sorted_by_id(queries.suffix_array_dedup(spark, small_dir))
    for row, doc_bytes, mask in zip(
        rows, encoded, compute_repeat_masks(encoded, 200), strict=True
    ):
        deduped = bytes(byte for byte, removed in zip(doc_bytes, mask) if not removed)
        assert row[1:] == (
            len(doc_bytes),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(deduped).hexdigest(),
        )


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, remove):
    duplicate_text = generate_text(7, 30)
    rows = [
        (1, NOTICE, "x", "a"),
        (1, NOTICE, "x", "a"),
        (2, duplicate_text, None, "b"),
    ]
    rows += [(3, duplicate_text, "y", "c"), (None, duplicate_text, "z", None)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, spans string, anchor string"
    )
    actual = [
        (row.doc_id, len(row.spans), row.anchor)
        for row in collect_sorted_by_id(remove(docs, 20))
    ]
    assert actual == [(1, 0, "a"), (2, 1, "b"), (3, 1, "c"), (None, 0, None)]


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_handles_empty_input(spark, remove):
    assert remove(corpus(spark, [])).count() == 0
