"""Byte-level substring deduplication using a partitioned difference cover (DC3) suffix array.

Suffixes are partitioned so that those sharing a long prefix are co-located in one shard (see
:mod:`wayfold.llm.repeats`). Each shard is sorted with the cover {1, 2} modulo 3: sort the triples
at the sampled positions, recurse on their ranks, and merge in the remaining suffixes. Duplicates
are then adjacent in the suffix array, so comparing neighbouring prefixes finds all of them.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wayfold.llm import textarrays
from wayfold.llm.corpus import deduplicate_by_id
from wayfold.llm.repeats import (
    DEFAULT_SHARD_BYTES,
    find_candidates,
    maximal_spans,
    with_spans,
    without,
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = DEFAULT_SHARD_BYTES // 2
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Matches never cross document boundaries. Duplicates are detected on the original input and all
    occurrences are removed, including overlapping ones within one document. The result has the
    input columns plus ``n_bytes``, ``n_removed``, ``spans`` (zero-based start and end offsets of
    the maximal removed spans) and ``kept_bytes``, which is binary because a span boundary can split
    a multi-byte character.

    Null texts are treated as empty, and long texts are processed in full. Rows are deduplicated by
    id, keeping the greatest text. Rows with a null id are excluded from matching. Existing columns
    with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)
    candidates = find_candidates(docs, "byte", min_bytes, shard_bytes)
    spans_df = candidates.repeated_spans(
        lambda shard: _find_repeated_byte_spans(shard, min_bytes)
    )
    schema_ddl = "n_bytes bigint, n_removed bigint, spans array<array<bigint>>, kept_bytes binary"
    return textarrays.with_computed_columns(
        with_spans(docs, spans_df), _remove_byte_spans, schema_ddl, "text", "spans"
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols. Symbols must be positive.

    Ties are ordered arbitrarily, which limits the recursion to log3(depth) levels even on highly
    repetitive text.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.append(symbols, [0, 0, 0]).astype(np.int64)
    base = max(int(text.max()), size) + 2

    # The first half of the sample must end in padding, so that no comparison runs into the second.
    sample = np.append(np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3))
    triples = _triple_keys(text[sample], text[sample + 1], text[sample + 2], base)
    order = np.argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    if depth > 3 and triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks, math.ceil(depth / 3))
    sample = sample[order]
    sample = sample[sample < size]

    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    non_sample = 3 * np.argsort(text[0:size:3] * base + rank[1 : size + 1 : 3])

    # Sample and non-sample suffixes can be compared by rank after advancing one or two symbols.
    is_mod1 = sample % 3 == 1
    positions = np.append(non_sample, sample[is_mod1])
    keys = text[positions] * base + rank[positions + 1]
    insert_idx = np.searchsorted(keys[len(non_sample) :], keys[: len(non_sample)])
    positions = np.append(non_sample, sample[~is_mod1])
    keys = _triple_keys(text[positions], text[positions + 1], rank[positions + 2], base)
    insert_idx += np.searchsorted(keys[len(non_sample) :], keys[: len(non_sample)])
    return np.insert(sample, insert_idx, non_sample)


def _triple_keys(
    first: np.ndarray, second: np.ndarray, third: np.ndarray, base: int
) -> np.ndarray:
    """Encode triples of values below ``base`` as integer keys that preserve their sort order."""
    pairs = first * base + second
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * base + third


def _find_repeated_byte_spans(shard: pa.Table, width: int) -> np.ndarray:
    """Return (row index, start, end) for each repeated byte span in a shard."""
    # Two copies of a passage are enough to detect all of its duplicates.
    source_rows = np.repeat(np.arange(len(shard)), np.minimum(shard["copies"], 2))
    data, offsets = textarrays.text_bytes(shard["text"].take(source_rows))
    is_window_start, is_duplicate = np.zeros((2, len(data)), bool)
    is_window_start[
        textarrays.concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    ] = True

    suffixes = build_suffix_array(data.astype(np.int64) + 1, width)
    suffixes = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(data, width)
    batch_size = max(1, textarrays.SLICE_BYTES // width)
    for start in range(0, len(suffixes), batch_size):
        batch = suffixes[start : start + batch_size + 1]
        prefixes = windows[batch]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_duplicate[batch[1:][matches_next]] = is_duplicate[
            batch[:-1][matches_next]
        ] = True

    start, end = textarrays.find_marked_runs(is_duplicate, offsets)
    row = np.searchsorted(offsets, start, "right") - 1
    spans = np.column_stack(
        [source_rows[row], start - offsets[row], end - 1 + width - offsets[row]]
    )
    return np.unique(spans, axis=0)


def _remove_byte_spans(texts: pa.Array, found: pa.Array) -> tuple:
    original_texts = textarrays.as_bytes(texts)
    spans = list(map(maximal_spans, found.to_pylist()))
    deduped_texts = list(map(without, original_texts, spans))
    n_bytes = np.array([len(text) for text in original_texts])
    return (
        n_bytes,
        n_bytes - [len(text) for text in deduped_texts],
        spans,
        deduped_texts,
    )
