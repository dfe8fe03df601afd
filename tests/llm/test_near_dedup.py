from itertools import accumulate
from unittest.mock import Mock

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    apply_random_edits,
    generate_text,
    cluster_by_similarity,
)
from wayfold.llm import near_dedup, queries
from wayfold.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates


def collect_sizes_and_components(df):
    rows = collect_sorted_by_id(df)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return [(row.n_shingles, row.component_id) for row in rows]


def test_sample_corpus_matches_all_pairs_reference(spark, small_dir, small_texts):
    result = queries.minhash_near_dedup(spark, small_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sizes_and_components(result) == cluster_by_similarity(small_texts, 2)


def test_clusters_edge_cases_threshold_ties_and_transitive_chains(spark):
    words = [f"u{i}" for i in range(2000)]
    long_text = generate_text(1, 150_000)
    at_threshold = [
        "a b c d e",
        "A B C D E f",
        " ".join(words[:401]),
        " ".join(words[:501]),
    ]
    below_threshold = [" ".join(words[600:1000]), " ".join(words[600:1101])]
    chain = [" ".join(words[start : start + 100]) for start in range(1200, 1400, 10)]
    texts = [*at_threshold, *below_threshold, *chain, *EDGE_CASE_TEXTS * 2, "É", "é"]
    texts += [long_text, apply_random_edits(long_text, 2, 500)]
    actual = collect_sizes_and_components(
        cluster_near_duplicates(corpus(spark, texts), shingle_words=2)
    )
    assert actual == cluster_by_similarity(texts, 2)
    assert [component for _, component in actual[:26]] == [0, 0, 2, 2, 4, 5, *[6] * 20]


def test_large_cluster_near_threshold_keeps_cross_block_matches(spark):
    base = generate_text(3, 120)
    boilerplate = generate_text(4, 80)
    variants = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(120)]
    edited_variants = [
        apply_random_edits(text, 1000 + seed, 1)
        for seed, text in enumerate(variants[4::5])
    ]
    with_boilerplate = [
        f"{generate_text(seed, seed % 40)} {boilerplate}" for seed in range(200, 260)
    ]
    texts = [*variants, *edited_variants, *with_boilerplate, *[base] * 30]
    result = cluster_near_duplicates(corpus(spark, texts), block_load=12_000)
    assert collect_sizes_and_components(result) == cluster_by_similarity(texts, 5)


def test_overlap_chain_compares_only_candidate_pairs(spark, monkeypatch):
    words = [f"u{i}" for i in range(3000)]
    starts = accumulate(5 if i % 7 == 0 else 15 for i in range(200))
    texts = [" ".join(words[start : start + 100]) for start in starts]
    tiles_spy = Mock(wraps=near_dedup._tiles)
    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    result = cluster_near_duplicates(
        corpus(spark, texts), shingle_words=2, block_load=4400
    )
    assert collect_sizes_and_components(result) == cluster_by_similarity(texts, 2)
    # The chain spans 50 blocks, but no text overlaps more than 14 others.
    _, second_pass = tiles_spy.call_args_list
    assert second_pass.args[0].count() <= 14 * len(texts)


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    text = generate_text(5, 60)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (1, None, "b"),
        (2, text, "c"),
        (None, text, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    assert [tuple(row) for row in collect_sorted_by_id(drop_near_duplicates(docs))] == [
        rows[0],
        rows[-1],
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    "options", [{"threshold": 0.3}, {"sketch_size": 16}, {"shingle_words": 0}]
)
def test_rejects_options_that_would_miss_matches(spark, options):
    with pytest.raises(ValueError):
        cluster_near_duplicates(corpus(spark, []), **options)
