"""Batches of texts as NumPy arrays, for work inside tasks.

A batch is one array of symbols, ``data``, and the ``bounds`` that cut it: text ``i`` is
``data[bounds[i]:bounds[i + 1]]``. Arrow batches are worked on in slices of about half a megabyte,
so a task's memory follows its longest text and not its partition.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wayfold.functions.columns import as_column

SLICE_BYTES = 1 << 19

_BYTES = [bytes([value]) for value in range(256)]
NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
ALPHANUMERIC = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])
LOWER_CASE = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)

# An odd base for polynomial hashes modulo 2**64, and its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Ranges of whole rows that hold about ``SLICE_BYTES`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns that ``compute`` derives from slices of ``inputs``, the first being a text.

    ``compute`` returns one sequence for each of ``fields``. Columns of the same names are replaced.
    """
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch.field(0)):
                values = compute(*batch[part].flatten())
                arrays = [
                    pa.array(value, field.type) for value, field in zip(values, struct)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(struct))

    holder = "_" * max(map(len, rows.columns)) + "fields"
    # Otherwise a filter on one of the fields would be given its own copy of the computation.
    once = computed.asNondeterministic()
    given = (as_column(column).alias(f"input_{n}") for n, column in enumerate(inputs))
    return (
        rows.withColumn(holder, once(F.struct(*given)))
        .withColumns({name: F.col(holder)[name] for name in schema.names})
        .drop(holder)
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text. Null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` and ``bounds`` of the texts' UTF-8 bytes. Null is empty."""
    each = as_bytes(texts)
    return np.frombuffer(b"".join(each), np.uint8), np.cumsum([0, *map(len, each)])


def find_marked_runs(
    marks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal runs of marked symbols begin and end. No run leaves its text."""
    joined = np.zeros(len(marks) + 1, bool)
    joined[1:-1] = marks[:-1] & marks[1:]
    joined[bounds] = False
    return np.flatnonzero(marks & ~joined[:-1]), np.flatnonzero(marks & ~joined[1:]) + 1


def word_spans(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in ``data`` every word begins and ends, and the ``bounds`` of the texts in words."""
    begins, ends = find_marked_runs(in_word[data], bounds)
    return begins, ends, np.searchsorted(begins, bounds)


def lowercase_word_hashes(
    texts: pa.Array, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word with A-Z lower-cased, and the ``bounds`` of the texts."""
    data, bounds = text_bytes(texts)
    begins, ends, word_bounds = word_spans(data, bounds, in_word)
    return span_hashes(LOWER_CASE[data], begins, ends), word_bounds


def span_hashes(
    data: np.ndarray, begins: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of each ``data[begin:end]`` that does not depend on where the span lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.add(data, np.uint64(1), out=sums[1:])
    sums *= _powers(_HASH_BASE, len(sums))
    np.cumsum(sums, out=sums)
    hashes = sums[ends] - sums[begins]
    hashes *= _powers(_HASH_BASE_INVERSE, len(sums))[begins]
    # The shifts and multipliers of the SplitMix64 finaliser.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive symbols."""
    return span_hashes(
        data, slice(0, max(0, len(data) - width + 1)), slice(width, None)
    )


def _powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(min(count, 1024), base, np.uint64))
    high = np.cumprod(np.full(count // 1024 + 1, low[-1], np.uint64))
    return np.outer(np.append(np.uint64(1), high[:-1]), low).ravel()[:count]


def concat_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` with ``count`` numbers for each pair, laid end to end."""
    return np.arange(counts.sum()) + np.repeat(
        firsts - (np.cumsum(counts) - counts), counts
    )
