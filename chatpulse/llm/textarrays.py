"""Texts as numpy arrays: one UTF-8 byte array per batch, with words and rolling hashes over it.

Every function works on whole batches, so a task spends its time in numpy and not in a loop over
rows.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Text bytes worked on at once; the arrays made along the way take about 60 times as much.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256).astype(np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _table(allowed: Callable[[int], bool]) -> np.ndarray:
    return np.array([allowed(b) for b in range(256)])


# Byte classes of UTF-8 text; bytes from 0x80 up belong to characters outside ASCII.
NOT_SPACE = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALPHANUMERIC = _table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts in it (one more entry ends it)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice stay near `limit` bytes; one text is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Start and end byte of each word, and the number of words before each text.

    A word is a longest run of bytes of class `inside` within one text.
    """
    part = inside[data]
    begins, ends = part.copy(), part.copy()
    begins[1:] &= ~part[:-1]
    ends[:-1] &= ~part[1:]
    first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begins[first], ends[last] = part[first], part[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        row = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts, ends) -> np.ndarray:
    """A 64-bit hash of `values[start:end]` for every span, each at constant cost."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A large number for each byte, for `span_hashes`."""
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word, never zero."""
    return span_hashes(byte_values(data), starts, ends) | np.uint64(1)


def spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count-1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def with_result(
    docs: DataFrame, text: str, result: StructType, work: Callable[[pa.Array], pa.StructArray]
) -> tuple[DataFrame, str]:
    """Add one struct column holding `work` of each text; returns the frame and the column's name.

    `work` gets the texts of one slice.  The input columns pass through unchanged, whatever their
    names and types, and the new column's name clashes with none of them.
    """
    name = "result"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    if docs.schema[text].dataType != StringType():
        raise TypeError(f"{text} must be a string column")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, work(part.column(text))], [*part.schema.names, name]
                )

    schema = StructType([*docs.schema.fields, StructField(name, result)])
    return docs.mapInArrow(run, schema), name
