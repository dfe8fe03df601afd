"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00byte",
    "naïve 日本語 😀 text",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by ``doc_id``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_repeat_masks(sequences: Sequence[Sequence], width: int) -> list[list[bool]]:
    """Return a mask per sequence marking tokens covered by a window that occurs more than once."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for start, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[start : start + width] = [True] * width
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[list[int]]:
    return [list(run.span()) for run in re.finditer(b"\x01+", bytes(mask))]


def cluster_by_similarity(
    texts: Sequence[str | None], width: int
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its cluster (Jaccard >= 0.8)."""
    shingles, inverted_index = [], defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = tuple((text or "").encode().lower().split())
        starts = range(max(1, len(words) - width + 1)) if words else ()
        shingles.append({words[start : start + width] for start in starts})
        for shingle in shingles[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    labels = list(range(len(texts)))
    for (i, j), overlap in overlaps.items():
        labels_differ = labels[i] != labels[j]
        if labels_differ and overlap >= Fraction(4, 5) * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))
