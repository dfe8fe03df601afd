"""Partition a corpus so that identical windows are co-located in one small shard.

A *window* is a fixed number of consecutive units (bytes or words) of one text. Its *anchor* is its
minimizer, the shorter substring with the minimum hash, so identical windows have the same anchor.
Consecutive windows usually share an anchor; the text they cover is a *chunk* (a row of ``pieces``).
Every window in the corpus belongs to exactly one chunk.

1. Only the anchors are shuffled. If an anchor occurs once, its windows are unique.
2. The remaining chunks are extracted, and identical ones are deduplicated with a count.
3. A skewed anchor shared by many distinct chunks, such as the last line of a common notice, is
   split by re-chunking with longer anchors, up to the full window length.

Hashes are only used for partitioning. Duplicates are detected on the chunk text, using the index
that each of the two exact substring deduplication operators builds per shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm import textarrays
from wayfold.llm.corpus import materialise_and_release_shuffle
from wayfold.scale.skew import broadcast_if_small

DEFAULT_SHARD_BYTES = 1 << 19

Span = tuple[int, int]

_POSITION_MASK = np.uint64((1 << 32) - 1)
# Start a new chunk after roughly this many windows with the same anchor.
_MAX_RUN_LENGTH = 4096


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with their text index, start unit and byte range."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray
    begin: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _TextChunker:
    """Splits texts into chunks. An anchor is ``slack`` units shorter than a window."""

    unit: Literal["byte", "word"]
    window: int
    slack: int

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        if self.unit == "byte":
            return self._runs_of_units(data, offsets)
        begins, ends, offsets = textarrays.word_spans(data, offsets)
        runs = self._runs_of_units(textarrays.span_hashes(data, begins, ends), offsets)
        return runs._replace(begin=begins[runs.begin], end=ends[runs.end - 1])

    def _runs_of_units(self, units: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        if np.diff(offsets).max() < self.window:
            empty = np.empty(0, np.int64)
            return _AnchorRuns(empty, empty, empty, empty.astype(bool), empty, empty)
        hashes = textarrays.window_hashes(units, self.window - self.slack)
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, self.slack + 1)

        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        boundaries = np.concatenate([offsets, offsets - self.window + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        begin = np.flatnonzero(is_run_start)
        end = np.append(begin[1:], len(minimizers)) + self.window - 1
        row = np.searchsorted(offsets, begin, "right") - 1
        begin, end, row = (
            values[end <= offsets[row + 1]] for values in (begin, end, row)
        )
        anchor = hashes[minimizers[begin] & _POSITION_MASK].view(np.int64)

        # In periodic text the same anchor recurs every few units. Merge those runs into one chunk.
        start = begin - offsets[row]
        head = np.flatnonzero(
            np.diff([anchor, row, start // _MAX_RUN_LENGTH], prepend=-1).any(axis=0)
        )
        tail = np.append(head[1:], len(begin)) - 1
        return _AnchorRuns(
            row[head], start[head], anchor[head], tail > head, begin[head], end[tail]
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per chunk. Per slice, a ``known`` repeated anchor gets ``salt`` 0 once."""
        for batch in batches:
            for row_slice in textarrays.text_slices(batch["text"]):
                runs = self.runs(*textarrays.text_bytes(batch["text"][row_slice]))
                _, first_indices, inverse, counts = np.unique(
                    runs.anchor,
                    return_index=True,
                    return_inverse=True,
                    return_counts=True,
                )
                doc_id = batch["doc_id"][row_slice].to_numpy()[runs.row]
                salt = doc_id | 1
                salt[first_indices] = 0
                yield pa.record_batch(
                    [
                        doc_id,
                        runs.start,
                        runs.anchor,
                        salt,
                        runs.periodic | (counts[inverse] > 1),
                    ],
                    names=["doc_id", "start", "anchor", "salt", "known"],
                )

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunk texts that begin at unit ``start``, keeping only ``wanted`` offsets if provided."""
        for batch in batches:
            for sub_batch in map(
                batch.__getitem__, textarrays.text_slices(batch["text"])
            ):
                data, offsets = textarrays.text_bytes(sub_batch["text"])
                runs = self.runs(data, offsets)
                if "wanted" in sub_batch.schema.names:
                    row = np.repeat(
                        np.arange(len(sub_batch)), sub_batch["wanted"].value_lengths()
                    )
                    candidate_keys = (
                        row << 32 | sub_batch["wanted"].flatten().to_numpy()
                    )
                    is_candidate = np.isin(runs.row << 32 | runs.start, candidate_keys)
                    runs = _AnchorRuns(*(values[is_candidate] for values in runs))
                raw, spans = data.tobytes(), zip(runs.begin.tolist(), runs.end.tolist())
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].take(runs.row),
                        "start": sub_batch["start"].to_numpy()[runs.row] + runs.start,
                        "anchor": runs.anchor,
                        "text": pa.array(
                            [raw[begin:end] for begin, end in spans], pa.binary()
                        ),
                    }
                )


def _chunk_texts(texts: DataFrame, chunker: _TextChunker) -> DataFrame:
    schema = "doc_id bigint, start bigint, anchor bigint, text binary"
    return materialise_and_release_shuffle(
        texts.mapInArrow(chunker.pieces, schema), "pieces"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Candidates:
    """Chunks (``pieces``) that may contain a repeated window, and their deduplicated byte size."""

    pieces: DataFrame
    distinct_bytes: int
    shard_bytes: int

    def shards(self) -> DataFrame:
        """Return ``shard``, ``anchor``, ``text`` and the ``copies`` count per distinct chunk."""
        n_shards = max(1, math.ceil(self.distinct_bytes / self.shard_bytes))
        distinct_chunks = self.pieces.groupBy("anchor", "text").agg(
            F.count("*").alias("copies")
        )
        return distinct_chunks.withColumn("shard", F.pmod("anchor", F.lit(n_shards)))

    def repeated_spans(self, search: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return ``doc_id`` and ``spans``, as sorted and possibly overlapping (begin, end) pairs.

        ``search`` takes a shard and returns rows of (chunk index, begin, end).
        """

        def search_shard(shard: pa.Table) -> pa.Table:
            chunk_index, begin, end = search(shard).reshape(-1, 3).astype(np.int64).T
            return pa.table(
                {
                    "digest": shard["digest"].take(chunk_index),
                    "begin": begin,
                    "end": end,
                }
            )

        digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")
        matches = (
            self.shards()
            .select("*", digest)
            .groupBy("shard")
            .applyInArrow(search_shard, "digest binary, begin bigint, end bigint")
        )
        span = F.array(F.col("start") + F.col("begin"), F.col("start") + F.col("end"))
        spans = (
            self.pieces.select("doc_id", "start", digest)
            .join(matches.hint("merge"), "digest")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
        return materialise_and_release_shuffle(spans, "spans")


def find_candidates(
    docs: DataFrame, unit: Literal["byte", "word"], window: int, shard_bytes: int
) -> Candidates:
    """Find chunks that cover every repeated window in ``docs``. Document ids must be unique."""
    if window < 1:
        raise ValueError(f"A repeat has at least one {unit}")
    chunker = _TextChunker(unit, window, slack=window // 2)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    schema = "doc_id bigint, start bigint, anchor bigint, salt bigint, known boolean"
    candidate_starts = (
        # Salts depend on row order, so sort to keep them deterministic across task retries.
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(chunker.anchors, schema)
        .withColumn("repeats", F.col("known") | (anchor_count > 1))
        .filter("repeats")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("wanted"))
    )
    chunks = _chunk_texts(
        texts.join(candidate_starts, "doc_id").withColumn("start", F.lit(0)), chunker
    )

    completed_chunks, distinct_bytes = [], 0
    while True:
        anchor_sizes = materialise_and_release_shuffle(
            _compute_anchor_sizes(chunks), "anchor-loads"
        )
        is_skewed = (
            (F.col("load") > shard_bytes)
            & (F.col("n_pieces") > 1)
            & (chunker.slack > 0)
        )
        non_skewed_bytes, n_skewed = anchor_sizes.agg(
            F.sum(F.when(~is_skewed, F.col("load"))), F.count_if(is_skewed)
        ).first()
        distinct_bytes += non_skewed_bytes or 0
        if not n_skewed:
            chunks = reduce(DataFrame.unionByName, completed_chunks, chunks)
            return Candidates(chunks, distinct_bytes, shard_bytes)
        skewed_anchors = broadcast_if_small(
            anchor_sizes.filter(is_skewed).select("anchor")
        )
        completed_chunks.append(chunks.join(skewed_anchors, "anchor", "left_anti"))
        chunker = replace(chunker, slack=chunker.slack // 4)
        chunks = _chunk_texts(
            chunks.join(skewed_anchors, "anchor", "left_semi"), chunker
        )


def _compute_anchor_sizes(chunks: DataFrame) -> DataFrame:
    """Return the number of distinct chunks per anchor and their total bytes as ``load``."""
    distinct_chunks = chunks.select(
        "anchor", F.hash("text"), F.length("text").alias("size")
    ).distinct()
    return distinct_chunks.groupBy("anchor").agg(
        F.count("*").alias("n_pieces"), F.sum("size").alias("load")
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``spans`` onto the documents, leaving null where a document has none."""
    return docs.drop("spans").join(spans, "doc_id", "left")


def maximal_spans(spans: Iterable[Span] | None) -> list[Span]:
    """Merge adjacent or overlapping spans. The input must be sorted by start offset."""
    merged: list[Span] = []
    for begin, end in spans or ():
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return merged


def without(text: bytes, spans: Iterable[Span]) -> bytes:
    """Return ``text`` with the given sorted, non-overlapping byte spans removed."""
    offsets = [0, *(position for span in spans for position in span), len(text)]
    return b"".join(text[begin:end] for begin, end in zip(offsets[::2], offsets[1::2]))
