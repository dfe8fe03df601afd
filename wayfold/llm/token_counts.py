"""Exact token counts at every prefix of a text, for SentencePiece BPE models with byte fallback.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own text. Of the tokens ending at a given character, exactly one is therefore compatible with the
last token of the preceding prefix, so each prefix count can be derived from a shorter one. Encoding
the full text once is not sufficient, because a truncated word is tokenised differently.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wayfold.llm.textarrays import as_bytes, with_computed_columns

_SPACE_MARK = "▁"
# Token 0 represents a fallback byte of an unknown character, and also means "no previous token".
_BYTE = 0
# Size of the token pair cache (a prime). Evicted entries are recomputed on demand.
_PAIR_SLOTS = 2_097_143
# With this many active segments or fewer, vectorisation overhead outweighs the benefit.
_MIN_VECTORISED_SEGMENTS = 16


class PrefixCounter:
    """Count prefix tokens by dynamic programming, using the model serialised in ``proto``.

    Raises ``ValueError`` if the model normalises text or is not BPE with byte fallback.
    """

    def __init__(self, proto: bytes) -> None:
        self._proto = proto
        self._model = SentencePieceProcessor(model_proto=proto)
        model = self._model
        vocab_size = self._model.vocab_size()
        vocab = {
            model.IdToPiece(token).replace(_SPACE_MARK, " ").encode(): token
            for token in range(vocab_size)
            if not (
                model.IsControl(token) or model.IsUnknown(token) or model.IsByte(token)
            )
        }
        self._size = np.ones(vocab_size, np.int64)
        self._shorter = np.full(vocab_size, _BYTE)
        for piece, token in vocab.items():
            suffix_tokens = (
                vocab[piece[i:]] for i in range(1, len(piece)) if piece[i:] in vocab
            )
            self._size[token], self._shorter[token] = len(piece), next(
                suffix_tokens, _BYTE
            )

        # Build a byte trie of the vocabulary. Node 0 is the root and also marks a missing child.
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._child = np.zeros(256 * len(prefixes), np.int32)
        edges = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        self._child[edges] = range(1, len(prefixes))
        self._token_at = np.array([vocab.get(prefix, _BYTE) for prefix in prefixes])
        self._judged = np.full(_PAIR_SLOTS, -1)

        probe = "  Uncharacteristically ﬁne,\tso\n\U0010fffd "
        if (
            any(b"\n" in piece for piece in vocab)
            or model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or self.prefix_counts([probe.encode()])[0][-1] != len(model.encode(probe))
        ):
            raise ValueError("The model is not a plain BPE model with byte fallback")

    def __reduce__(self) -> tuple:
        """Pickle only the model proto to avoid sending the larger lookup tables to executors."""
        return type(self), (self._proto,)

    @classmethod
    def load(cls, model_file: str, folder: str | None = None) -> "PrefixCounter":
        """Read a model from ``folder`` or ``TOKENIZER_DIR``. Executors do not need the file."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], model_file), "rb"
        ) as file:
            return cls(file.read())

    def prefix_counts(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... code points of each UTF-8 text."""
        # The model prepends a space to each text. Newline is a safe separator: no token has one.
        prefixed_texts = [
            b"\n " + text.replace(_SPACE_MARK.encode(), b" ") for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        counts = self._count_all_prefixes(self._longest_tokens(data))
        is_char_end = np.append(data[1:] >> 6 != 0b10, True)
        offsets = np.cumsum([0, *map(len, prefixed_texts)])
        text_counts = []
        for start, end in zip(offsets, offsets[1:]):
            text_counts.append(
                counts[start + 1 : end][is_char_end[start + 1 : end]] - counts[start]
            )
            text_counts[-1][0] = 0
        return text_counts

    def _longest_tokens(self, data: np.ndarray) -> np.ndarray:
        """Find the longest token ending at each byte by traversing the trie from every offset."""
        longest = np.full(len(data), _BYTE)
        data = np.append(data, np.uint8(ord("\n")))
        pos = np.arange(len(data))
        node = self._child[data]
        while len(active := np.flatnonzero(node)):
            pos, node = pos[active], node[active]
            token = self._token_at[node]
            matches = np.flatnonzero(token)
            longest[pos[matches]] = token[matches]
            pos += 1
            node = self._child[256 * node + data[pos]]
        return longest

    def _count_all_prefixes(self, last_tokens: np.ndarray) -> np.ndarray:
        """Count tokens per byte prefix, shortening ``last_tokens`` in place until pairs are valid.

        No token crosses a segment boundary, so segments are independent and advance in lockstep.
        """
        indices = np.arange(len(last_tokens))
        min_token_start = np.minimum.accumulate(
            (indices + 1 - self._size[last_tokens])[::-1]
        )[::-1]
        is_boundary = np.append(min_token_start == indices, True)
        segment_starts = pos = np.flatnonzero(is_boundary[:-1])
        counts = np.zeros(len(last_tokens), np.int64)
        while len(pos) > _MIN_VECTORISED_SEGMENTS:
            token = last_tokens[pos]
            prev = pos - self._size[token]
            has_prev = ~is_boundary[prev + 1]
            counts[pos] = counts[prev] * has_prev + 1
            is_valid = self._stay_apart(last_tokens[prev] * has_prev, token)
            last_tokens[pos] = np.where(is_valid, token, self._shorter[token])
            pos = (pos + is_valid)[~(is_valid & is_boundary[pos + 1])]
        for resume_pos in pos.tolist():
            self._finish_stretch(resume_pos, last_tokens, is_boundary, counts)
        count_offsets = np.cumsum(np.append(0, counts[segment_starts[1:] - 1]))
        return counts + np.repeat(
            count_offsets, np.diff(segment_starts, append=len(last_tokens))
        )

    def _finish_stretch(
        self,
        pos: int,
        last_tokens: np.ndarray,
        is_boundary: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Finish counting one segment, such as a long run of one letter, with a scalar loop."""
        while True:
            prev = pos - self._size[last_tokens[pos]]
            left, count = (
                (_BYTE, 0)
                if is_boundary[prev + 1]
                else (last_tokens[prev], counts[prev])
            )
            pair_key = int(left * len(self._size) + last_tokens[pos])
            if self._judged[pair_key % _PAIR_SLOTS] >> 1 != pair_key:
                self._judged[pair_key % _PAIR_SLOTS] = (
                    pair_key << 1 | self._is_encoding(pair_key)
                )
            if not self._judged[pair_key % _PAIR_SLOTS] & 1:
                last_tokens[pos] = self._shorter[last_tokens[pos]]
                continue
            counts[pos], pos = count + 1, pos + 1
            if is_boundary[pos]:
                return

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated text."""
        pair_keys = left * len(self._size) + right
        cached = self._judged[pair_keys % _PAIR_SLOTS]
        if len(cache_misses := np.flatnonzero(cached >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            entries = new_keys << 1 | np.array(
                [self._is_encoding(key) for key in new_keys.tolist()]
            )
            self._judged[new_keys % _PAIR_SLOTS], cached[cache_misses] = (
                entries,
                entries[inverse],
            )
        return (cached & 1).astype(bool)

    def _is_encoding(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, len(self._size))
        tokens = [right] if left == _BYTE else [left, right]
        # The newline isolates the model's leading space. Skip those first two tokens when comparing.
        text = "\n" + "".join(map(self._model.IdToPiece, tokens))
        return right == _BYTE or self._model.encode(text)[2:] == tokens


def count_tokens(docs: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Add ``n_tokens`` and ``token_steps``, excluding BOS and EOS tokens.

    ``token_steps`` delta-encodes the prefix counts of ``text`` as one signed byte per code point:
    the first ``n`` deltas sum to the token count of the first ``n`` code points.

    Null and empty texts have no tokens, and long texts are counted in full. Special token strings
    such as ``<s>`` are treated as plain text. Counts depend only on ``text``, so duplicate rows get
    the same count and nulls in other columns have no effect. Existing columns with the output names
    are overwritten. Empty input returns an empty DataFrame.
    """

    def count_batch(texts: pa.Array) -> tuple[list[int], list[bytes]]:
        prefix_counts = counter.prefix_counts(as_bytes(texts))
        deltas = [np.diff(counts).astype(np.int8).tobytes() for counts in prefix_counts]
        return [counts[-1] for counts in prefix_counts], deltas

    return with_computed_columns(
        docs, count_batch, "n_tokens bigint, token_steps binary", "text"
    )


def fit_to_budget(counts_df: DataFrame, budget: int | Column) -> DataFrame:
    """Find the longest prefix within ``budget`` tokens from the output of :func:`count_tokens`.

    Adds ``fit_chars`` and ``fit_tokens`` without re-tokenising. The budget may vary by row. A null
    budget means no limit, and a negative budget gives an empty prefix.
    """

    def find_longest_prefixes(
        token_steps: pa.Array, budgets: pa.Array
    ) -> tuple[list[int], list[int]]:
        n_chars, n_tokens = [], []
        for deltas, limit in zip(as_bytes(token_steps), budgets.to_pylist()):
            counts = np.append(0, np.cumsum(np.frombuffer(deltas, np.int8)))
            within_budget = counts <= (np.inf if limit is None else max(0, limit))
            n_chars.append(np.flatnonzero(within_budget)[-1])
            n_tokens.append(counts[n_chars[-1]])
        return n_chars, n_tokens

    schema_ddl = "fit_chars bigint, fit_tokens bigint"
    return with_computed_columns(
        counts_df, find_longest_prefixes, schema_ddl, "token_steps", F.lit(budget)
    )


def truncate_to_budget(counts_df: DataFrame, budget: int | Column) -> DataFrame:
    """Truncate ``text`` using :func:`fit_to_budget` and update ``n_tokens`` and ``token_steps``."""
    truncated_cols = {
        name: F.substr(name, F.lit(1), "fit_chars") for name in ("text", "token_steps")
    }
    truncated_df = fit_to_budget(counts_df, budget).withColumns(
        truncated_cols | {"n_tokens": F.col("fit_tokens")}
    )
    return truncated_df.drop("fit_chars", "fit_tokens")
