"""Detect benchmark contamination with a positional inverted index, entirely in Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.corpus import (
    deduplicate_by_id,
    split_normalised_words,
    materialise_and_release_shuffle,
)
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class PositionalIndex:
    """Materialised ``postings`` (``term``, ``doc_id``, ``position``) for every word in ``texts``.

    Postings stay partitioned by document, so a frequent word's posting list is spread across all
    tasks and never shuffled. Terms are 32-bit hashes; matches are verified against the words.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        """Build an index from documents with unique IDs, skipping rows with a null ID."""
        texts = docs.select("doc_id", "text").filter(F.isnotnull("doc_id"))
        postings = _explode_words(texts).select(
            F.hash("word").alias("term"), "doc_id", "position"
        )
        return cls(texts, materialize(postings, "postings"))

    def search(self, phrases: DataFrame, slop: int = 0, n_rarest: int = 2) -> DataFrame:
        """Return ``phrase, doc_id, start, positions`` for every match of each phrase (word array).

        Words are matched greedily in order from ``start``, with at most ``slop`` intervening words
        in total. Candidates come from intersecting the posting lists of a phrase's ``n_rarest``
        terms, shifted back by each term's offset. Other words are checked only for candidates.
        """
        if slop < 0 or n_rarest < 1:
            raise ValueError(
                "The slop cannot be negative, and one list at least must be read"
            )
        phrases = phrases.select(
            "phrase", F.xxhash64("phrase").alias("phrase_id")
        ).distinct()
        terms = materialize(
            phrases.select("*", F.posexplode("phrase").alias("i", "word")), "terms"
        )
        candidates = materialise_and_release_shuffle(
            self._intersect(terms, slop, n_rarest), "candidates"
        )

        candidate_ids = broadcast_if_small(candidates.select("doc_id").distinct())
        candidate_words = _explode_words(
            self.texts.join(candidate_ids, "doc_id", "left_semi")
        )
        word_matches = F.sort_array(F.collect_list(F.struct("i", "position")))
        return (
            candidates.join(terms, "phrase_id")
            .withColumn("delay", F.explode(F.sequence(F.lit(0), F.lit(slop))))
            .withColumn("position", F.col("start") + F.col("i") + F.col("delay"))
            .join(candidate_words, ["doc_id", "position", "word"])
            .groupBy("phrase", "doc_id", "start")
            .agg(_earliest_ordered_positions(word_matches).alias("positions"))
            .filter("size(positions) = size(phrase) AND get(positions, 0) = start")
        )

    def _intersect(self, terms: DataFrame, slop: int, n_rarest: int) -> DataFrame:
        terms = terms.select("phrase_id", "i", F.hash("word").alias("term"))
        vocabulary = broadcast_if_small(terms.select("term").distinct())
        term_counts = (
            self.postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
        )
        phrase_window = Window.partitionBy("phrase_id")
        rarest_terms = (
            lookup_join(terms, term_counts, ["term"], "left")
            .withColumn(
                "rank", F.row_number().over(phrase_window.orderBy("count", "i"))
            )
            .withColumn(
                "n_lists", F.least(F.count("*").over(phrase_window), F.lit(n_rarest))
            )
            .withColumn("possible", F.every(F.isnotnull("count")).over(phrase_window))
            .filter("possible AND rank <= n_lists")
            .select("term", "phrase_id", "i", "n_lists")
        )
        return (
            self.postings.join(
                broadcast_if_small(materialize(rarest_terms, "rarest-terms")), "term"
            )
            .withColumn("delay", F.explode(F.sequence(F.lit(0), F.lit(slop))))
            .withColumn("start", F.col("position") - F.col("i") - F.col("delay"))
            .groupBy("phrase_id", "doc_id", "start", "n_lists")
            .count()
            # Use >= because a term can occur more than once within the slop.
            .filter("count >= n_lists")
            .select("phrase_id", "doc_id", "start")
        )


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", F.posexplode(split_normalised_words("text")).alias("position", "word")
    )


def _earliest_ordered_positions(word_matches: Column) -> Column:
    """Greedily pick increasing positions for a phrase's words from sorted ``(i, position)``."""

    def append_if_next(acc: Column, word_match: Column) -> Column:
        is_after_previous = word_match["position"] > F.coalesce(
            F.array_max(acc), F.lit(-1)
        )
        is_next = (word_match["i"] == F.size(acc)) & is_after_previous
        return F.when(is_next, F.array_append(acc, word_match["position"])).otherwise(
            acc
        )

    return F.aggregate(word_matches, F.array().cast("array<int>"), append_if_next)


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each word n-gram. Shorter items are kept whole."""
    last_start = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    return (
        benchmark.select("item_id", split_normalised_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "first", ngram_size).alias("phrase"))
        .distinct()
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id, n_words, hit_positions, n_hit, item_ids, contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a hit if it is part of a match of ``ngram_size`` consecutive words from a benchmark item
    (``item_id``, ``text``), or of an entire shorter item. A match may span up to ``slop``
    intervening words, which do not count as hits. Both output arrays are sorted and distinct.

    Null and empty texts yield no words in either input, and texts are never truncated. Duplicate
    items count once; an item with a null ID produces hits but is omitted from ``item_ids``.
    Documents are deduplicated by ID, keeping the lexicographically greatest text. Rows with a null
    ID are also searched, and are deduplicated by text. Other columns are ignored. An empty
    benchmark produces no hits.
    """
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    return _apply_with_surrogate_ids(
        docs.select("doc_id", "text"),
        lambda texts: _build_contamination_report(texts, ngrams, slop),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, with their columns unchanged."""

    def drop_matching_docs(df: DataFrame) -> DataFrame:
        matches = PositionalIndex.build(df).search(
            build_benchmark_ngrams(benchmark, ngram_size), slop
        )
        contaminated_ids = materialise_and_release_shuffle(
            matches.select("doc_id").distinct(), "contaminated"
        )
        return df.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")

    return _apply_with_surrogate_ids(docs, drop_matching_docs)


def _apply_with_surrogate_ids(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which needs unique IDs, using text hashes as surrogates for null IDs."""
    result = transform(deduplicate_by_id(docs.filter(F.isnotnull("doc_id"))))
    null_id_docs = docs.filter(F.isnull("doc_id"))
    if null_id_docs.isEmpty():
        return result
    surrogate_result = transform(
        deduplicate_by_id(null_id_docs.withColumn("doc_id", F.xxhash64("text")))
    )
    return result.unionByName(surrogate_result.withColumn("doc_id", F.lit(None)))


def _build_contamination_report(
    texts: DataFrame, ngrams: DataFrame, slop: int
) -> DataFrame:
    index = PositionalIndex.build(texts)
    matches = materialise_and_release_shuffle(index.search(ngrams, slop), "matches")

    word_counts = index.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
    hits = matches.select("doc_id", F.explode("positions").alias("position"))
    hits = hits.groupBy("doc_id").agg(F.collect_set("position").alias("hit_positions"))
    matched_items = matches.select("doc_id", "phrase").distinct().join(ngrams, "phrase")
    matched_items = matched_items.groupBy("doc_id").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    report = texts.select("doc_id")
    for agg_df in (word_counts, hits, matched_items):
        report = report.join(agg_df, "doc_id", "left")
    positions, item_ids = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_positions", "item_ids")
    )
    return report.select(
        "doc_id",
        F.zeroifnull("n_words").alias("n_words"),
        positions,
        F.size(positions).cast("bigint").alias("n_hit"),
        item_ids,
        F.isnotnull("hit_positions").alias("contaminated"),
    )
