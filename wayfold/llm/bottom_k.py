"""Bottom-k sketches of word shingles, and similarity matching within a bounded batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from wayfold.llm import textarrays

# A filter's false-negative probability for a pair exactly at the similarity threshold. It falls
# steeply for more similar pairs, and is zero for pairs whose union fits in a sketch.
MISS_PROBABILITY = 1e-7

_SENTINEL_HASH = np.iinfo(np.int64).max


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    word_hashes, offsets = textarrays.lowercase_word_hashes(texts, textarrays.NOT_SPACE)
    widths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    starts = textarrays.concat_ranges(offsets[:-1], counts)
    hashes = textarrays.span_hashes(
        word_hashes, starts, starts + np.repeat(widths, counts)
    )
    hashes_per_text = map(
        np.sort, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
    )
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in hashes_per_text
    ]


@dataclass(frozen=True)
class BottomK:
    """Bottom-k MinHash, which keeps a set's ``size`` smallest values under one hash function."""

    shingle_words: int
    threshold: float
    size: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.7 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.7 to 1"
            )
        if self.least_shared_entries() < 1:
            raise ValueError(f"Sketches of {self.size} values would miss similar pairs")

    def describe(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return the cardinality, digest and sketch of each text's shingle set."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        digests = [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        return (
            list(map(len, shingle_sets)),
            digests,
            [hashes[: self.size] for hashes in shingle_sets],
        )

    def least_shared_entries(self) -> int:
        """Return a probabilistic lower bound on the number of shared (hash, next hash) entries.

        Applies to the sketches of two large, similar sets: each hash in the sketch of their union
        belongs to both with probability at least ``threshold``.
        """
        hit_prob = self.threshold
        pmf_after_hit = np.zeros(self.size)
        pmf_after_miss = np.zeros(self.size)
        pmf_after_miss[0] = 1
        for _ in range(self.size):
            pmf_after_hit, pmf_after_miss = (
                hit_prob * (np.roll(pmf_after_hit, 1) + pmf_after_miss),
                (1 - hit_prob) * (pmf_after_hit + pmf_after_miss),
            )
        return int(
            np.searchsorted(np.cumsum(pmf_after_hit + pmf_after_miss), MISS_PROBABILITY)
        )

    def least_estimate(self) -> float:
        """Return the Hoeffding lower bound on the Jaccard estimate of a similar pair."""
        return self.threshold - math.sqrt(-math.log(MISS_PROBABILITY) / (2 * self.size))

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of verified similarity edges between a tile's components."""
        _, labels, component_sizes = np.unique(
            tile["component"], return_inverse=True, return_counts=True
        )
        # Sort the largest component first, since its rows need no comparison with each other.
        order = np.argsort(labels != component_sizes.argmax(), kind="stable")
        labels = labels[order]
        doc_ids = tile["doc_id"].to_numpy()[order]
        shingle_sets = compute_shingle_sets(
            tile["text"].take(order), self.shingle_words
        )
        index = _SketchIndex(shingle_sets, self.size)
        bitsets = _ShingleBitsets(shingle_sets, self.threshold)

        edges = []
        for row in range(component_sizes.max(), len(shingle_sets)):
            overlaps = index.overlaps(row)[:row]
            candidates = np.flatnonzero((overlaps > 0) & (labels[:row] != labels[row]))
            estimates = index.estimates(row, candidates, overlaps[candidates])
            candidates = candidates[estimates >= self.least_estimate()]
            candidates = candidates[bitsets.similar(row, candidates)]
            matched_labels, first_indexes = np.unique(
                labels[candidates], return_index=True
            )
            edges += [(row, neighbour) for neighbour in candidates[first_indexes]]
            labels[np.isin(labels, matched_labels)] = labels[row]
        src, dst = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"src": src, "dst": dst})


class _SketchIndex:
    """Inverted index from each hash to the sketches that contain it."""

    def __init__(self, shingle_sets: list[np.ndarray], size: int) -> None:
        self._sketches = np.full((len(shingle_sets), size), _SENTINEL_HASH)
        for sketch, hashes in zip(self._sketches, shingle_sets):
            sketch[: len(hashes)] = hashes[:size]
        order = np.argsort(self._sketches, axis=None)
        self._values = self._sketches.ravel()[order]
        self._holders = order // size

    def overlaps(self, row: int) -> np.ndarray:
        """Count the hashes that the sketch at ``row`` shares with each indexed sketch."""
        query_hashes = self._sketches[row][self._sketches[row] != _SENTINEL_HASH]
        starts, ends = (
            np.searchsorted(self._values, query_hashes, side)
            for side in ("left", "right")
        )
        matching_rows = self._holders[textarrays.concat_ranges(starts, ends - starts)]
        return np.bincount(matching_rows, minlength=len(self._sketches))

    def estimates(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity to each candidate over the hash range both sketches cover."""
        sketch = self._sketches[row]
        candidate_sketches = self._sketches[candidates]
        cutoffs = np.minimum(
            candidate_sketches[:, -1], min(sketch[-1], _SENTINEL_HASH - 1)
        )
        n_in_range = np.searchsorted(sketch, cutoffs, "right") + (
            candidate_sketches <= cutoffs[:, None]
        ).sum(axis=1)
        return overlaps / (n_in_range - overlaps)


class _ShingleBitsets:
    """Full shingle sets as bitsets, with one bit per hash that occurs in at least two sets."""

    def __init__(self, shingle_sets: list[np.ndarray], threshold: float) -> None:
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        _, hash_ids, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1)[hash_ids]
        row = np.repeat(np.arange(len(shingle_sets)), self._sizes)[is_shared]
        word, bit = np.divmod(np.cumsum(doc_freq > 1)[hash_ids[is_shared]], 64)
        self._bits = np.zeros((len(shingle_sets), word.max(initial=0) + 1), np.uint64)
        np.add.at(self._bits, (row, word), np.uint64(1) << bit.astype(np.uint64))

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Flag the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        intersection = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        union = self._sizes[candidates] + self._sizes[row] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
