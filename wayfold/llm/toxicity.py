"""Compression-based toxicity classification: toxic text compresses better with a toxic dictionary.

Text is compressed as a stream of 8-byte word hashes rather than characters, so each dictionary
match is a whole word and saves the same amount in every language. At character level, substrings
shared by toxic and non-toxic words add too much noise.

One zstandard dictionary is trained per class. It contains class-specific words along with words
common to both classes, whose effects cancel out. Each window of a text is compressed with both.
Windows overlap by half, and counts are aggregated over the full text and over its densest span.
The baseline rate of each byte saving in non-toxic windows, and the logistic regression that maps
excess savings to a probability, are calibrated on out-of-fold texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm import textarrays
from wayfold.llm.bottom_k import compute_shingle_sets
from wayfold.llm.corpus import sample_labelled_docs
from wayfold.scale.scratch import materialize

_N_FOLDS = 4
_SKETCH_SIZE = 15
# Largest saving tracked, in bytes. A window with several toxic words reaches this cap.
_MAX_SAVING = 63
# Bytes saved per word: hash size minus match overhead. Repeats within a window save nothing.
_WORD_SAVING = 5
# Appended to every window and absent from all dictionaries. Without it, zstandard would skip the
# last word, store a window raw when the gain is small, and switch encoding when all words match.
_WINDOW_TERMINATOR = b"\xff" * 32
# Dictionaries need padding because zstandard does not index their first and last bytes.
_PADDING = bytes(32)
# Likelihood ratio that a word must exceed to be considered class-specific.
_TYPICAL_RATIO = 4
# Window counts up to this many standard deviations above the mean are treated as noise.
_CHANCE_DEVIATIONS = 3
# Number of consecutive non-overlapping windows in a span, roughly one paragraph.
_STRETCH_WINDOWS = 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic compression dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Count each text's windows where the toxic dictionary saves at least 0, 1, ... bytes.

        Each row holds the full-text counts followed by the densest-span counts. The text is split
        twice, half a window apart, and the higher count is used to avoid double-counting words.
        """
        hashes, offsets = textarrays.lowercase_word_hashes(
            texts, textarrays.ALPHANUMERIC
        )
        shifts = 0, self.window_words // 2
        return np.maximum(*(self._tallies(hashes, offsets, shift) for shift in shifts))

    def _tallies(
        self, hashes: np.ndarray, offsets: np.ndarray, shift: int
    ) -> np.ndarray:
        """Compute counts for one alignment, with the first window shortened by ``shift`` words."""
        data = hashes.tobytes()
        window_bytes = hashes.itemsize * self.window_words
        byte_offsets = (offsets * hashes.itemsize).tolist()
        windows = [
            data[max(start, text_start) : min(start + window_bytes, text_end)]
            + _WINDOW_TERMINATOR
            for text_start, text_end in zip(byte_offsets, byte_offsets[1:])
            for start in range(
                text_start - shift * hashes.itemsize, text_end, window_bytes
            )
        ]
        savings = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        meets_threshold = savings.clip(0)[:, None] >= np.arange(_MAX_SAVING + 1)
        prefix_sums = np.zeros((len(windows) + 1, _MAX_SAVING + 1), np.int32)
        np.cumsum(meets_threshold, axis=0, dtype=np.int32, out=prefix_sums[1:])

        n_windows = -(-(np.diff(offsets) + shift) // self.window_words)
        ends = n_windows.cumsum()
        starts = ends - n_windows
        non_empty = n_windows > 0
        text_counts = prefix_sums[ends] - prefix_sums[starts]
        span_ends = np.minimum(
            np.arange(len(windows)) + _STRETCH_WINDOWS, ends.repeat(n_windows)
        )
        span_counts = np.zeros_like(text_counts)
        span_counts[non_empty] = np.maximum.reduceat(
            prefix_sums[span_ends] - prefix_sums[:-1], starts[non_empty]
        )
        return np.hstack([text_counts, span_counts])


def _compressed_sizes(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + dict_content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, baseline window counts and logistic regression coefficients.

    ``chance`` holds the weighted number of non-toxic windows that reached each byte saving.
    """

    dictionaries: CompressionDictionaries
    chance: tuple[float, ...]
    weights: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _compute_features(
            self.dictionaries.savings(texts), np.array(self.chance)
        )
        return _sigmoid((features * self.weights).sum(axis=1))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted`` (0 or 1).

    Scores at or above ``threshold`` are predicted 1. Scores depend only on ``text``, so duplicate
    rows get the same score and nulls in other columns have no effect. Null and empty texts score
    the same as any text with no toxic window. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    scored_df = textarrays.with_computed_columns(
        docs, lambda texts: [model.probabilities(texts)], "score double", "text"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    window_words: int = 16,
    dictionary_words: int = 1000,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` documents with a ``label`` (1 is toxic) in ``labels``.

    Each dictionary holds up to ``dictionary_words`` class-specific words and as many common words.
    Duplicates and near-duplicates share the weight of one document. Null labels are ignored. With
    no toxic examples, every text scores close to 0.
    """
    sample_df = _with_folds_and_weights(
        sample_labelled_docs(docs, labels, max_training_rows)
    )
    *fold_dicts, final_dicts = _train_dictionaries(
        sample_df, window_words, dictionary_words
    )

    def compute_savings(
        texts: pa.Array, folds: pa.Array
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        out_of_fold = np.zeros((len(texts), 2 * (_MAX_SAVING + 1)), np.int64)
        for fold, dictionaries in enumerate(fold_dicts):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            out_of_fold[rows] = dictionaries.savings(texts.take(rows))
        return list(out_of_fold), list(final_dicts.savings(texts))

    schema_ddl = "unseen array<int>, seen array<int>"
    savings_df = textarrays.with_computed_columns(
        sample_df, compute_savings, schema_ddl, "text", "fold"
    )
    aggregated_df = savings_df.groupBy("label", "unseen", "seen").agg(
        F.sum("weight").alias("weight")
    )
    return _calibrate(final_dicts, aggregated_df.toArrow())


def _with_folds_and_weights(df: DataFrame) -> DataFrame:
    """Assign folds and sample weights from bottom-k sketches so that near-duplicates share both."""

    def compute_sketches(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                np.resize(hashes, _SKETCH_SIZE)
                for hashes in compute_shingle_sets(texts, 5)
            ]
        ]

    df = textarrays.with_computed_columns(
        df, compute_sketches, "sketch array<bigint>", "text"
    )
    fold = F.pmod(F.col("sketch")[0], F.lit(_N_FOLDS))
    df = materialize(
        df.withColumns({"fold": fold, "kind": F.xxhash64("sketch")}), "sample"
    )
    weights_df = (
        df.select("kind", F.explode("sketch").alias("hash"))
        .withColumn("n_holders", F.count("*").over(Window.partitionBy("hash")))
        .groupBy("kind")
        .agg((1 / F.median("n_holders")).alias("weight"))
    )
    return df.join(F.broadcast(weights_df), "kind")


def _calibrate(
    dictionaries: CompressionDictionaries, savings_table: pa.Table
) -> ToxicityModel:
    """Fit a model to the out-of-fold (``unseen``) and in-sample (``seen``) savings.

    For smoothing, one non-toxic pseudo-observation is added: a window with a single toxic word.
    Otherwise a small training set with no such example would make any single match decisive.
    """
    is_toxic = np.append(savings_table["label"], False)
    weights = np.append(savings_table["weight"], 1.0)
    pseudo_counts = np.tile(np.arange(_MAX_SAVING + 1) <= _WORD_SAVING, 2)
    out_of_fold, in_sample = (
        np.append(
            savings_table[name].combine_chunks().flatten(), pseudo_counts
        ).reshape(len(is_toxic), -1)
        for name in ("unseen", "seen")
    )
    # Take the maximum, as a non-toxic word may appear in the final toxic dictionary only.
    baseline = np.maximum(
        *(
            weights[~is_toxic] @ savings[~is_toxic]
            for savings in (out_of_fold, in_sample)
        )
    ).round(6)
    baseline = baseline[: _MAX_SAVING + 1]
    coefs = _fit_logistic(_compute_features(out_of_fold, baseline), is_toxic, weights)
    return ToxicityModel(dictionaries, tuple(baseline.tolist()), coefs)


def _distinct_words(texts: pa.Array) -> list[list[np.ndarray]]:
    hashes, offsets = textarrays.lowercase_word_hashes(texts, textarrays.ALPHANUMERIC)
    return [list(map(np.unique, np.split(hashes.view(np.int64), offsets[1:-1])))]


def _train_dictionaries(
    sample_df: DataFrame, window_words: int, max_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on the full sample."""

    def sum_class_weights(df: DataFrame, *keys: str) -> DataFrame:
        toxic_weight = F.when(F.col("label"), F.col("weight")).otherwise(0.0)
        return (
            df.groupBy(*keys, "fold")
            .agg(
                F.sum(toxic_weight).alias("toxic"),
                F.sum(F.col("weight") - toxic_weight).alias("ordinary"),
            )
            .withColumn("without", F.explode(F.lit(list(range(_N_FOLDS + 1)))))
            .filter("without != fold")
            .groupBy(*keys, "without")
            .agg(
                *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "ordinary"))
            )
        )

    words_df = textarrays.with_computed_columns(
        sample_df, _distinct_words, "words array<bigint>", "text"
    )
    totals_df = sum_class_weights(sample_df).toDF(
        "without", "all_toxic", "all_ordinary"
    )
    role, strength = _role_and_strength()
    rank_window = Window.partitionBy("without", "role").orderBy(
        F.desc("strength"), "word"
    )
    top_words = (
        sum_class_weights(words_df.withColumn("word", F.explode("words")), "word")
        .join(F.broadcast(totals_df), "without")
        .select("without", "word", role.alias("role"), strength.alias("strength"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_words)
        .collect()
    )

    def serialise_words(held_out_fold: int, role: str) -> bytes:
        hashes = [
            row.word
            for row in top_words
            if (row.without, row.role) == (held_out_fold, role)
        ]
        return np.array(sorted(hashes), np.int64).tobytes()

    def build_dictionaries(held_out_fold: int) -> CompressionDictionaries:
        # Common words have the same offset from the end of both dictionaries, so cost equal bits.
        toxic, non_toxic, common = (
            serialise_words(held_out_fold, r) for r in ("toxic", "ordinary", "common")
        )
        return CompressionDictionaries(toxic + common, non_toxic + common, window_words)

    return [build_dictionaries(held_out_fold) for held_out_fold in range(_N_FOLDS + 1)]


def _role_and_strength() -> tuple[Column, Column]:
    """Return columns for a word's class (by likelihood-ratio test, else ``common``) and score."""
    n_toxic = F.col("toxic")
    n_non_toxic = F.col("ordinary")
    doc_freq = n_toxic + n_non_toxic
    n_docs = F.col("all_toxic") + F.col("all_ordinary")
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count * n_docs / (doc_freq * F.col(total)))
        ).otherwise(0.0)
        for count, total in ((n_toxic, "all_toxic"), (n_non_toxic, "all_ordinary"))
    )
    # Correct for multiple testing: more documents mean more words to test, so raise the threshold.
    is_significant = log_likelihood_ratio > F.log1p(n_docs)
    scaled_toxic = n_toxic * F.col("all_ordinary")
    scaled_non_toxic = n_non_toxic * F.col("all_toxic")
    role = (
        F.when(
            is_significant & (scaled_toxic > _TYPICAL_RATIO * scaled_non_toxic), "toxic"
        )
        .when(
            is_significant & (scaled_non_toxic > _TYPICAL_RATIO * scaled_toxic),
            "ordinary",
        )
        .otherwise("common")
    )
    return role, F.when(role == "common", doc_freq).otherwise(log_likelihood_ratio)


def _compute_features(savings: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, and log-scaled peak and total excess savings.

    The threshold for each saving is based on how many windows reach it in non-toxic text of the
    same length, so noise does not accumulate in long texts. The densest span is compared with the
    densest span of such a text, so the full-text noise allowance cannot mask a toxic passage.
    """
    text_counts, span_counts = np.hsplit(savings, 2)
    scale = text_counts[:, :1] / baseline[0]
    # The variance combines that of this text's count and that of the training count.
    threshold = scale * baseline + _CHANCE_DEVIATIONS * np.sqrt(
        scale * (1 + scale) * baseline
    )
    span_excess = span_counts - _dense_span_threshold(
        text_counts[:, :1], baseline / baseline[0]
    )
    # Texts that fit in a single span are already covered by the full-text threshold.
    span_excess[text_counts[:, 0] <= _STRETCH_WINDOWS] = 0
    excess = np.maximum(text_counts - threshold, span_excess)[:, 1:].clip(0)
    peak = excess.clip(max=1).sum(axis=1)
    total = excess.sum(axis=1)
    return np.column_stack([np.ones(len(savings)), np.log1p(peak), np.log1p(total)])


def _dense_span_threshold(n_windows: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Return the noise threshold for densest-span counts, given a per-window baseline ``rate``.

    Each cluster size adds up to 1, depending on how likely such a cluster is to occur by chance.
    """
    threshold = np.zeros((len(n_windows), len(rate)))
    for k in range(_STRETCH_WINDOWS):
        expected_clusters = n_windows * (
            math.comb(_STRETCH_WINDOWS - 1, k) * rate ** (k + 1)
        )
        threshold += (
            expected_clusters + _CHANCE_DEVIATIONS * np.sqrt(expected_clusters)
        ).clip(max=1)
    return threshold


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, with a weak L2 penalty towards a 5% base rate."""
    prior = np.array([-math.log(19), 0, 0])
    reg_param = 0.3
    coefs = np.zeros(len(prior))
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + reg_param * (
            coefs - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return tuple(coefs.round(6).tolist())
