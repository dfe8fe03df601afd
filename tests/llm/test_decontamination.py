from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    split_normalised_words,
    generate_text,
)
from wayfold.llm import queries
from wayfold.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEM = generate_text(1, 14)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_search(text, items):
    """Return the word count, matched word positions and matching benchmark item ids."""
    words = split_normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_normalised_words(item)) for item_id, item in items
    ):
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def brute_force_proximity_search(words, phrase, slop):
    """Yield each match's start and the earliest in-order positions of the phrase's words."""
    for start in range(len(words)):
        candidates = iter(range(start, min(start + len(phrase) + slop, len(words))))
        positions = [
            next((i for i in candidates if words[i] == word), None) for word in phrase
        ]
        if positions[0] == start and None not in positions:
            yield start, positions


def test_sample_corpus_matches_brute_force(spark, small_dir, small_texts):
    items = list(
        zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values())
    )
    rows = collect_sorted_by_id(queries.benchmark_decontamination(spark, small_dir))
    for row, text in zip(rows, small_texts, strict=True):
        n_words, hit_positions, item_ids = brute_force_search(text, items)
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert row[1:] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in rows)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_edge_case_texts_and_items_match_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("wayfold.scale.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM[:70]),
        (2, "Naïve"),
        (3, "la " * 12),
        (None, "one"),
    ]
    items += [(4, None), (5, "?!"), (6, "nul byte absent")]
    words = BENCHMARK_ITEM.split()
    texts = [*EDGE_CASE_TEXTS, "NAÏVE", "la " * 9, "la, " * 40]
    texts += [" ".join(words[:9]), " ".join(words[::-1])]
    texts += [
        "--".join(words[2:12]).upper(),
        f"{generate_text(2, 100_000)} {BENCHMARK_ITEM}",
    ]
    rows = collect_sorted_by_id(
        find_contamination(corpus(spark, texts), benchmark(spark, items))
    )
    actual = [(row.n_words, row.hit_positions, row.item_ids) for row in rows]
    assert actual == [brute_force_search(text, items) for text in texts]


def test_proximity_search_allows_up_to_slop_inserted_words(spark):
    index = PositionalIndex.build(
        corpus(spark, ["a b c", "x a x b x c", "a x x b x c", "c b a"])
    )
    phrases = spark.createDataFrame([(["a", "b", "c"],)], "phrase array<string>")
    actual = [
        (row.doc_id, row.start, row.positions)
        for row in collect_sorted_by_id(index.search(phrases, slop=2))
    ]
    assert actual == [(0, 0, [0, 1, 2]), (1, 1, [1, 3, 5])]


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_with_repeated_words_matches_brute_force(spark, slop):
    texts = [generate_text(seed, 30, vocabulary=5) for seed in range(30)]
    phrases = {
        tuple(generate_text(-seed, 1 + seed % 4, vocabulary=5).split())
        for seed in range(1, 25)
    }
    phrases_df = spark.createDataFrame(
        [(list(phrase),) for phrase in phrases], "phrase array<string>"
    )
    actual = (
        PositionalIndex.build(corpus(spark, texts)).search(phrases_df, slop).collect()
    )
    expected = [
        (list(phrase), doc_id, *match)
        for phrase in phrases
        for doc_id, text in enumerate(texts)
        for match in brute_force_proximity_search(text.split(), phrase, slop)
    ]
    assert len(actual) == len(expected) and sorted(map(tuple, actual)) == sorted(
        expected
    )


def test_searches_rows_with_null_ids(spark):
    rows = [
        (1, "clean"),
        (None, "clean too"),
        (None, None),
        *[(None, f"see {BENCHMARK_ITEM}")] * 2,
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    result_df = find_contamination(docs, items).select("n_words", "n_hit", "doc_id")
    assert sorted(result_df.collect()) == [
        (0, 0, None),
        (1, 0, 1),
        (2, 0, None),
        (15, 14, None),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes and set(clean_df.collect()) == set(rows[:3])


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "clean", 7),
        (1, "clean", 7),
        (2, BENCHMARK_ITEM, 8),
        (2, BENCHMARK_ITEM, 8),
        (None, "no id", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, contaminated int")
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, BENCHMARK_ITEM)]).selectExpr("*", "1 AS words")
    )
    assert [tuple(row) for row in collect_sorted_by_id(clean_df)] == [rows[0], rows[-1]]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            corpus(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    result_df = find_contamination(
        corpus(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert result_df.first() == (0, 14, [], 0, [], False)
