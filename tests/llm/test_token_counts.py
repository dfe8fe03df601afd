import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)
from wayfold.llm import queries
from wayfold.llm.token_counts import PrefixCounter, count_tokens, truncate_to_budget

TEXT_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    *"the ation aaaa ==== <s> <unk> é 日本 😀".split(),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def n_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = SentencePieceProcessor(model_file=path)
    return lambda text: len(tokenizer.encode(text or ""))


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
def test_prefix_counts_match_sentencepiece(counter, n_tokens, texts):
    for text, counts in zip(
        texts, counter.prefix_counts([text.encode() for text in texts])
    ):
        assert counts.tolist() == [n_tokens(text[:end]) for end in range(len(text) + 1)]


def test_sample_corpus_counts_match_sentencepiece(
    spark, small_dir, small_texts, n_tokens
):
    expected = [
        (len(text.encode()), n_tokens(text), n_tokens(text) > 4096)
        for text in small_texts
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(queries.token_counts(spark, small_dir))
    ] == expected


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(
    spark, counter, n_tokens
):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 150_000), "a" * 50_000, " " * 5000]
    docs = corpus(spark, texts).withColumns(
        {"n_tokens": F.lit("x"), "doc_id": F.lit(None)}
    )
    rows = count_tokens(docs, counter).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_deltas = np.frombuffer(row.token_steps, np.int8)
        assert row.n_tokens == token_deltas.sum() == n_tokens(row.text)
        assert len(token_deltas) == len(row.text or "")


def test_truncation_keeps_the_longest_prefix_within_the_budget(
    spark, counter, n_tokens
):
    text = "Internationalisation isn't 日本語 😀 straightforward"
    counts_df = count_tokens(corpus(spark, [text] * 25), counter)
    for row in collect_sorted_by_id(
        truncate_to_budget(counts_df, F.nullif(F.col("doc_id") - 1, F.lit(3)))
    ):
        budget = 99 if row.doc_id == 4 else max(0, row.doc_id - 1)
        prefix_len = max(
            end for end in range(len(text) + 1) if n_tokens(text[:end]) <= budget
        )
        assert (row.text, row.n_tokens) == (
            text[:prefix_len],
            n_tokens(text[:prefix_len]),
        )
        assert len(row.token_steps) == prefix_len


def test_empty_input(spark, counter):
    assert truncate_to_budget(count_tokens(corpus(spark, []), counter), 5).count() == 0
