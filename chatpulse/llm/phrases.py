"""Fingerprints of texts that tell how much two texts have in common, wherever it stands.

A text is cut into phrases of about three characters, these into phrases of phrases, and so on.
Where a phrase begins depends only on the few characters around it, so a passage that two texts
share is cut alike in both, whatever stands before it.  The cuts come from tossing coins that are
fixed by the text: a symbol's label is the lowest bit in which it differs from the symbol before,
and that bit's value.  Neighbours keep different labels, and after four tosses only six labels are
left, so the smallest of them come every few symbols; a phrase begins at each.  Runs of one symbol
are one symbol first.  A phrase is named by a hash of its symbols.

A fingerprint holds the smallest names of the third level, phrases of some 30 characters.  Texts
with few of those add the second level, and very short ones the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.textarrays import SLICE_BYTES, byte_values, mix, slices, span_hashes, utf8

LEVELS = 3
NAMES = 64  # names kept per level; shares are estimated to within about 0.06
FEW = 16  # a level with fewer phrases is followed by the next finer one

_HEX = 8
_ONE = np.uint64(1)


def _toss(alphabet: int) -> np.ndarray:
    """The label of a symbol for each pair of different symbols (the one before, the symbol)."""
    before, symbol = np.indices((alphabet, alphabet))
    lowest = np.bitwise_count(((before ^ symbol) & -(before ^ symbol)) - 1)
    return np.where(before == symbol, 0, 2 * lowest + (symbol >> np.minimum(lowest, 62) & 1)).astype(np.uint8)


_TOSSES = _toss(128)


def _previous(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The symbol before each one; a text's first symbol gets one that differs from it."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[firsts] = symbols[firsts] ^ symbols.dtype.type(1)
    return before


def _labels(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A label below six for each symbol, different from its neighbours' labels."""
    differ = symbols ^ _previous(symbols, firsts)
    lowest = np.bitwise_count((differ & (~differ + _ONE)) - _ONE)
    lowest = np.minimum(lowest, 63)  # equal neighbours are left only where two hashes collide
    labels = (2 * lowest + ((symbols >> lowest.astype(np.uint64)) & _ONE).astype(np.uint8)).astype(np.uint8)
    for _ in range(3):
        labels = _TOSSES[_previous(labels, firsts), labels]
    return labels


def parse(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of each text, and where each text's phrases start.

    `symbols` holds all texts one after another; `offsets` has each text's start and the end.
    """
    if not len(symbols):
        return symbols, np.zeros(len(offsets), np.int64)
    firsts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    begins[firsts] = True
    if not begins.all():
        starts = np.flatnonzero(begins)
        runs = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
        symbols = np.where(runs > 1, mix(symbols[starts] + runs), symbols[starts])
        offsets, firsts = np.searchsorted(starts, offsets), np.searchsorted(starts, firsts)
    labels = _labels(symbols, firsts)
    begins = np.zeros(len(symbols), bool)
    begins[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    begins[firsts[1:] - 1] = False  # a text's last symbol has no neighbour to compare with
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    return span_hashes(symbols, starts, np.append(starts[1:], len(symbols))), np.searchsorted(starts, offsets)


def _first_level(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of bytes.  Bytes take far less room than names, so a long text is read in pieces;
    each piece begins a phrase."""
    names, bounds = [], np.zeros(len(offsets), np.int64)
    for begin in range(0, len(data), SLICE_BYTES):
        piece = data[begin : begin + SLICE_BYTES]
        found, at = parse(byte_values(piece), np.clip(offsets - begin, 0, len(piece)))
        names.append(found)
        bounds += at
    return np.concatenate(names) if names else np.zeros(0, np.uint64), bounds


def _smallest(names: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> dict[int, str]:
    """The smallest different names of each of `texts`, in order, as hexadecimal text."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    wanted = np.isin(owner, texts.astype(np.uint64))
    keys = np.unique(owner[wanted] << np.uint64(32) | names[wanted] >> np.uint64(32))
    at = np.searchsorted(keys, texts.astype(np.uint64) << np.uint64(32))
    ends = np.append(at[1:], len(keys))
    short = keys.astype(np.uint32).astype(">u4")
    return {t: short[a : min(a + NAMES, b)].tobytes().hex() for t, a, b in zip(texts.tolist(), at, ends, strict=True)}


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text: its levels from coarse to fine, parted by `-`."""
    levels = [_first_level(*utf8(texts))]
    for _ in range(LEVELS - 1):
        levels.append(parse(*levels[-1]))
    found: list[list[str]] = [[] for _ in range(len(texts))]
    wanted = np.arange(len(texts))
    for names, bounds in reversed(levels):
        if len(wanted):
            for text, part in _smallest(names, bounds, wanted).items():
                found[text].append(part)
            wanted = wanted[np.diff(bounds)[wanted] < FEW]
    return ["-".join(parts) for parts in found]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint of each text column; `columns` maps text columns to the new names.

    Equal texts have equal fingerprints.  Null counts as empty.  All other columns pass through;
    a column that has one of the new names is replaced.
    """
    names = {name.lower() for name in columns.values()}
    kept = [c for c in docs.columns if c.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: [] for name in columns.values()}
            for column, name in columns.items():
                for part in slices(batch, column):
                    found[name] += fingerprints(part.column(column))
            passed = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*passed, *map(pa.array, found.values(), [pa.string()] * len(found))], [*kept, *found])

    schema = docs.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(run, schema)


def _names(fingerprint: Column, level: int) -> Column:
    """The names of one level, from 1 for the coarsest; null where the fingerprint lacks it."""
    part = F.try_element_at(F.split(fingerprint, "-"), F.lit(level))
    return F.regexp_extract_all(part, F.lit(f".{{{_HEX}}}"), 0)


def likeness(one: Column, other: Column) -> Column:
    """The share of phrases that two texts have in common, from 0 to 1, by their fingerprints.

    Two texts are compared by the finest level that both fingerprints hold.  Equal fingerprints,
    those of two empty texts included, give 1.
    """
    share = F.lit(0.0)
    for level in range(1, LEVELS + 1):
        a, b = _names(one, level), _names(other, level)
        sample = F.slice(F.array_sort(F.array_union(a, b)), 1, NAMES)
        both = F.size(F.array_intersect(F.array_intersect(a, b), sample))
        # `both` of the sample are in both texts; as a share of the texts' mean size.
        dice = F.when(F.size(sample) > 0, 2 * both / (F.size(sample) + both)).otherwise(0.0)
        share = F.when(a.isNotNull() & b.isNotNull(), dice).otherwise(share)
    return F.when(one == other, F.lit(1.0)).otherwise(share)


def compare_texts(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint `text` and every text column in `others`, and compare them with it.

    `others` maps a column to a name: that column's fingerprint becomes `<name>_fingerprint`, its
    likeness to `text` becomes `near_<name>`.  The fingerprint of `text` is `fingerprint`.
    """
    marks = {column: f"{name}_fingerprint" for column, name in others.items()}
    found = with_fingerprints(docs, {text: "fingerprint", **marks})
    near = [likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint")).alias(f"near_{name}") for name in others.values()]
    return found.select("*", *near)
