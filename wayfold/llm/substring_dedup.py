"""Word-level substring deduplication using suffix automata built from reference shards.

The reference is the subset of the corpus that may be duplicated (see :mod:`wayfold.llm.repeats`).
Executors build one suffix automaton per reference shard. Streaming a text through an automaton
yields its matching statistics: for each word, the length of the longest passage ending there that
occurs at least twice in the shard. Maximal spans that meet the length threshold are removed.

If the reference fits in ``max_broadcast_bytes``, the automata are broadcast and matched against
whole documents. For larger references, matching every document against every shard would be
quadratic, so each automaton stays on its executor and receives only its candidate passages.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold.llm import textarrays
from wayfold.llm.corpus import deduplicate_by_id
from wayfold.llm.repeats import (
    DEFAULT_SHARD_BYTES,
    Candidates,
    Span,
    find_candidates,
    maximal_spans,
    with_spans,
    without,
)


class SuffixAutomaton(NamedTuple):
    """A suffix automaton that accepts every contiguous word sequence in a set of passages.

    For each state, ``moves`` holds its transitions by word, ``link`` its suffix link, and
    ``longest`` its maximum substring length. ``twice`` holds the states whose substrings repeat.
    """

    moves: list[dict]
    link: list[int]
    longest: list[int]
    twice: set[int]

    @classmethod
    def of(
        cls, passages: Iterable[Sequence[bytes]], copies: Iterable[int]
    ) -> "SuffixAutomaton":
        """Build the automaton incrementally. ``copies`` gives each passage's occurrence count."""
        transitions: list[dict] = [{}]
        links = [-1]
        max_lengths = [0]
        duplicate_states = []
        last = 0
        for words, n_copies in zip(passages, copies):
            # None is a sentinel that prevents matches from crossing passage boundaries.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                max_lengths.append(max_lengths[state] + 1)
                if n_copies > 1:
                    duplicate_states.append(last)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = transitions[state][word]
                if max_lengths[target] > max_lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    max_lengths.append(max_lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]
        # A state has multiple end positions if and only if it is the target of a suffix link.
        return cls(transitions, links, max_lengths, twice={*links, *duplicate_states})

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest repeated passage ending at each word."""
        transitions, links, max_lengths, repeated_states = self
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield (
                match_length
                if not state or state in repeated_states
                else max_lengths[links[state]]
            )

    def repeated_spans(self, words: Iterable[bytes], min_words: int) -> list[Span]:
        """Return the maximal spans covered by repeated passages of at least ``min_words`` words."""
        match_lengths = enumerate(self.matching_statistics(words), start=1)
        return maximal_spans(
            (end - length, end) for end, length in match_lengths if length >= min_words
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
    max_broadcast_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input and all occurrences are removed, including those within one document. The
    result has the input columns with the deduplicated ``text``, plus ``n_words``, ``n_removed`` and
    ``spans`` (zero-based start and end word offsets of the maximal removed spans). Each span's
    trailing whitespace is also removed; all other characters are preserved.

    Null, empty and short texts are unchanged, and long texts are processed in full. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are excluded from matching.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)
    reference = find_candidates(docs, "word", min_words, shard_bytes)
    if reference.distinct_bytes <= max_broadcast_bytes:
        matched_df = _match_documents_to_reference(docs, reference, min_words)
    else:
        spans_df = reference.repeated_spans(
            lambda shard: _find_repeated_word_spans(shard, min_words)
        )
        matched_df = with_spans(docs, spans_df)
    schema_ddl = (
        "text string, n_words bigint, n_removed bigint, spans array<array<bigint>>"
    )
    return textarrays.with_computed_columns(
        matched_df, _remove_word_spans, schema_ddl, "text", "spans"
    )


def _tokenise_shard(shard: pa.Table) -> list[list[bytes]]:
    return [text.split() for text in shard["text"].to_pylist()]


def _match_documents_to_reference(
    docs: DataFrame, reference: Candidates, min_words: int
) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            _tokenise_shard(shard), shard["copies"].to_pylist()
        )
        return pa.table({"tables": [pickle.dumps(tuple(automaton))]})

    automata_df = (
        reference.shards()
        .groupBy("shard")
        .applyInArrow(build_automaton, "tables binary")
    )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.tables) for row in automata_df.collect()]
    )

    def find_spans(texts: pa.Array, doc_ids: pa.Array) -> list[list[list[Span]]]:
        spans: list[list[Span]] = [[] for _ in texts]
        words = [text.split() for text in textarrays.as_bytes(texts)]
        for automaton in map(SuffixAutomaton._make, broadcast_automata.value):
            for row in np.flatnonzero(doc_ids.is_valid()):
                spans[row] += automaton.repeated_spans(words[row], min_words)
        return [list(map(sorted, spans))]

    return textarrays.with_computed_columns(
        docs, find_spans, "spans array<array<bigint>>", "text", "doc_id"
    )


def _find_repeated_word_spans(shard: pa.Table, min_words: int) -> np.ndarray:
    passages = _tokenise_shard(shard)
    automaton = SuffixAutomaton.of(passages, shard["copies"].to_pylist())
    return np.array(
        [
            (passage_idx, *span)
            for passage_idx, words in enumerate(passages)
            for span in automaton.repeated_spans(words, min_words)
        ]
    )


def _remove_word_spans(texts: pa.Array, found: pa.Array) -> tuple:
    data, offsets = textarrays.text_bytes(texts)
    word_starts, _, word_offsets = textarrays.word_spans(data, offsets)
    deduped_texts = texts.cast(pa.large_binary()).to_pylist()
    spans = list(map(maximal_spans, found.to_pylist()))
    for row, row_spans in enumerate(spans):
        if row_spans:
            starts = np.append(
                word_starts[word_offsets[row] : word_offsets[row + 1]], offsets[row + 1]
            )
            deduped_texts[row] = without(
                deduped_texts[row], starts[np.array(row_spans)] - offsets[row]
            )
    n_removed = [sum(end - start for start, end in row_spans) for row_spans in spans]
    return deduped_texts, np.diff(word_offsets), n_removed, spans
