import math
import random
from collections import Counter

import pytest

from tests.llm.support import collect_sorted_by_id
from wayfold.llm import queries
from wayfold.llm.mixing import mix_sources, repeat_documents

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes, weights, budget):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[src] for src in remaining
        )
        capped = {
            src: 2 * sizes[src]
            for src in remaining
            if scale * weights[src] > 2 * sizes[src]
        }
        targets |= capped or {src: scale * weights[src] for src in remaining}
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900 + ["B", "a", "é", "\U0001f600", "ﬁ", None] * 150 + ["tiny"] * 3
    )
    sizes = [int(rng.lognormvariate(4, 1)) for _ in sources]
    rows = [
        (n, "word " * size, source)
        for n, (size, source) in enumerate(zip(sizes, sources))
    ]
    edge_cases = [
        (-1, None, "hot"),
        (-2, " \n", "blank"),
        (-3, "word " * 30_000, "hot"),
    ]
    return spark.createDataFrame(rows + edge_cases, SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return collect_sorted_by_id(queries.build_standard_mix(docs))


def test_mix_meets_weighted_source_targets(mix):
    sizes = Counter()
    sampled_words = Counter()
    expected_words = Counter()
    for row in mix:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        expected_words[row.source] += row.size * row.rate
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    for row in mix:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in {math.floor(row.rate), math.ceil(row.rate)} & {0, 1, 2}
    assert dict(expected_words) == pytest.approx(targets, rel=1e-5)
    assert dict(sampled_words) == pytest.approx(targets, rel=0.005)


def test_uncapped_rates_share_one_exponential_tilt_per_source(mix):
    hot_rows = [row for row in mix if row.source == "hot"]
    mean_size = hot_rows[0].source_size / len(hot_rows)
    tilts = [
        math.log(row.rate) * (row.size + mean_size) / row.size
        for row in hot_rows
        if 0 < row.rate < 2
    ]
    assert len(tilts) > 100 and max(tilts) - min(tilts) < 1e-6


def test_mix_is_invariant_to_partitioning_and_skew_splitting(docs, mix, tiny_tasks):
    repartitioned_mix = collect_sorted_by_id(
        queries.build_standard_mix(docs.repartition(5, "text"))
    )
    assert [row.copies for row in repartitioned_mix] == [row.copies for row in mix]


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(docs, mix, monkeypatch):
    monkeypatch.setattr("wayfold.scale.skew.MAX_BROADCAST_ROWS", 0)
    assert collect_sorted_by_id(queries.build_standard_mix(docs)) == mix


def test_handles_duplicates_null_ids_unweighted_sources_and_column_collisions(spark):
    rows = [
        (1, "a b", "s", "x"),
        (1, "a b", "s", "x"),
        (None, "a", "s", "y"),
        (2, "a b", "t", "z"),
    ]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, size string")
    weights = spark.createDataFrame(
        [("s", 1), ("s", 0), ("t", None)], "source string, weight int"
    )
    mix = mix_sources(docs, weights, scale=5)
    assert [(row.size, row.copies) for row in collect_sorted_by_id(mix)] == [
        (2, 2),
        (2, 0),
        (0, 0),
    ]
    assert sorted(repeat_documents(docs, mix).collect()) == [
        (*rows[0], 1),
        (*rows[0], 2),
    ]


def test_empty_input(spark):
    assert queries.build_standard_mix(spark.createDataFrame([], SCHEMA)).count() == 0
