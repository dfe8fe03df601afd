"""Quality filtering with a learned decision list. Statistics and rules run in Spark SQL."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.corpus import sample_labelled_docs, split_on_whitespace
from wayfold.llm.decision_list import Rule, first_matching_rule, learn_rules

# The regex character class counted by each statistic.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": "A-Z",
    "n_digits": "0-9",
    "n_punctuation": ".,;:!?",
}

# Features available to rules besides the word count, as name -> (numerator, denominator).
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = [*RATIOS, "n_words"]


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50
) -> DataFrame:
    """Add counts over the full ``text``, their ``RATIOS``, and ``base_failed``.

    Words are split on ASCII whitespace and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    ``base_failed`` flags fewer than ``min_words`` words or over ``max_repeat_pct`` percent repeats.
    """
    text = F.coalesce("text", F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def build_counts(words: Column, lines: Column) -> dict[str, Column]:
        return {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: F.length(F.regexp_replace(text, f"[^{characters}]+", ""))
                for name, characters in CHARACTER_COUNTS.items()
            },
        }

    def build_counts_struct(parts: Column) -> Column:
        named_counts = build_counts(parts["words"], parts["lines"]).items()
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named_counts)
        )

    # A generator stops the optimiser from inlining the counts into every filter that uses them.
    parts = F.array(
        F.struct(
            split_on_whitespace(text).alias("words"), non_blank_lines.alias("lines")
        )
    )
    passthrough = docs.drop(*build_counts(F.array(), F.array()))
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * n_words
    )
    with_counts = passthrough.select(
        "*", F.inline(F.transform(parts, build_counts_struct))
    )
    return with_counts.withColumns(ratios | {"base_failed": failed})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(_: Column, start: Column) -> Column:
        trigram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(3))
        )
        return F.struct(trigram.alias("run"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            before, after = (
                F.get(trigrams, index + offset)["run"] for offset in (-1, 1)
            )
            return (trigram["run"] == before) | (trigram["run"] == after)

        starts = F.filter(trigrams, is_repeated)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    return _evaluate_once(
        F.sort_array(F.transform(F.slice(words, 1, n_trigrams), build_trigram)),
        count_covered_words,
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    **base_limits: int,
) -> list[Rule]:
    """Learn rejection rules from at most ``max_training_rows`` documents with a ``label``.

    Label 0 is low quality and 1 is high quality; null labels are ignored. Documents that fail the
    base limits of :func:`with_text_statistics` are already rejected, so they are excluded from
    training. Returns no rules if the labels contain fewer than two classes.
    """
    sample = with_text_statistics(
        sample_labelled_docs(docs, labels, max_training_rows), **base_limits
    )
    rows = sorted(sample.filter("NOT base_failed").select(*FEATURES, "label").collect())
    *features, label_values = np.array(rows, float).reshape(-1, len(FEATURES) + 1).T
    return learn_rules(dict(zip(FEATURES, features)), positive=label_values == 0)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], **base_limits: int
) -> DataFrame:
    """Add text statistics, ``rejected_by`` (the first matching rule, or null) and ``kept``.

    A document is kept unless it fails the base limits of :func:`with_text_statistics` or matches a
    rule. Values exactly at a base limit pass. Only the text is used, so duplicate rows get the same
    result and nulls in other columns have no effect. Null and empty texts have counts of 0 and
    fail; long texts cost one sort of their words. Input columns with the same name as an output
    column are overwritten. Empty input returns an empty result.
    """
    evaluated = with_text_statistics(docs, **base_limits).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))
