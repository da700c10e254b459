"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Candidates come from the binary Golay code of length 23, which has a codeword within three bits of
every word.  Two words at most two bits apart have a neighbour in common one bit from each, so
some codeword lies within four bits of both; a word has one such codeword or six.  Their indices
serve as keys that tolerate two errors.

A fingerprint is cut into segments of 23, 23 and 18 bits.  With at most four errors in all:

- if a segment has none, another has at most two: key on the clean segment and the other's index;
- else two segments have one error each and the third at most two: key on the clean half of each
  of the two and the third's index.

Either key holds 30 to 35 bits, so unrelated fingerprints rarely meet.  Those that share a key are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chatpulse.llm.components import connected_components
from chatpulse.llm.textarrays import LOWER, NOT_SPACE, spread, utf8, with_result, word_bounds
from chatpulse.sources.store import detach

SHINGLE = 4
MAX_BITS = 4

_GOLAY = 0b101011100011  # generator polynomial of the code
_WIDTHS = (23, 23, 18)
_HASH_SEED = 42


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GOLAY << (bit - 11)
    return word


def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the errors of up to four bits that lead to a codeword, and how many."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    single = [_remainder(1 << k) for k in range(23)]
    for size in range(5):
        for bits in combinations(range(23), size):
            rest = 0
            for k in bits:
                rest ^= single[k]
            found[rest].append(sum(1 << k for k in bits))
    return (
        np.array([(errors * 6)[:6] for errors in found], np.uint64),
        np.array([len(errors) for errors in found]),
    )


_ERRORS, _N_ERRORS = _patterns()
_REMAINDERS = [np.array([_remainder(b << s & 0x7FFFFF) for b in range(256)], np.uint64) for s in (0, 8, 16)]


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each 23-bit word: six columns, and which are real."""
    low, middle, high = (words >> np.uint64(s) & np.uint64(255) for s in (0, 8, 16))
    rest = _REMAINDERS[0][low] ^ _REMAINDERS[1][middle] ^ _REMAINDERS[2][high]
    return (words[:, None] ^ _ERRORS[rest]) >> np.uint64(11), np.arange(6) < _N_ERRORS[rest][:, None]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and the fingerprint each belongs to."""
    parts, shift = [], 0
    for width in _WIDTHS:
        parts.append(prints >> np.uint64(shift) & np.uint64((1 << width) - 1))
        shift += width
    keys, owners, kind = [], [], 0
    for coded, width in enumerate(_WIDTHS):
        codes, real = near_codewords(parts[coded])
        others = [k for k in range(3) if k != coded]
        halves = []
        for k in others:
            half = np.uint64(_WIDTHS[k] // 2)
            halves.append((parts[k] & ((np.uint64(1) << half) - np.uint64(1)), parts[k] >> half))
        exact = [parts[k] for k in others]
        exact += [(a << np.uint64(12)) | b for a in halves[0] for b in halves[1]]
        for value in exact:
            key = (np.uint64(kind) << np.uint64(36)) | (value[:, None] << np.uint64(12)) | codes
            keys.append(key[real])
            owners.append(np.broadcast_to(prints[:, None], real.shape)[real])
            kind += 1
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text's word shingles; zero for a text without words."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, NOT_SPACE)
    # The words again, one space after each, so that a shingle is one stretch of bytes.
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 32, np.uint8)
    inside = np.repeat(starts, sizes) + spread(sizes)
    joined[np.repeat(at, sizes) + spread(sizes)] = data[inside]
    n = np.diff(firsts)
    counts = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    first = np.repeat(firsts[:-1], counts) + spread(counts)
    last = np.minimum(first + shingle, np.repeat(firsts[1:], counts)) - 1
    whole, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(whole[a:b], _HASH_SEED) for a, b in zip(at[first].tolist(), (at + sizes)[last].tolist(), strict=True)),
        np.uint64,
        len(first),
    )
    return _majority(hashes, counts)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of `counts` hashes, a number with the bits that over half of them have set."""
    prints = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return prints
    # Four 16-bit counters fit in one number; pieces of 2**15 hashes keep them from overflowing.
    pieces = -(-counts[some] // (1 << 15))
    begins = np.repeat((np.cumsum(counts) - counts)[some], pieces) + spread(pieces) * (1 << 15)
    groups = np.cumsum(pieces) - pieces
    lanes = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, begins)
        for lane in range(0, 64, 16):
            ones = np.add.reduceat(sums >> np.uint64(lane) & np.uint64(0xFFFF), groups)
            over = 2 * ones.astype(np.int64) > counts[some]
            prints[some] |= over.astype(np.uint64) << np.uint64(lane + bit)
    return prints


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (fingerprint, representative) for the groups linked within `prints`.

    A fingerprint that has been reached is never compared again, so a group of near copies takes
    a few passes and returns one pair per member, not all pairs.
    """
    left, members, heads = prints, [], []
    while len(left):
        head, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            found, left = left[near], left[~near]
            queue.extend(found)
            members.append(found)
            heads.append(np.full(len(found), head))
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *members]), np.concatenate([none, *heads])


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each key; the rows arrive sorted by key."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        pairs = [(prints[two], prints[two + 1])]
        pairs += [_forest(np.sort(prints[a : a + n]), max_bits) for a, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True)]
        both = np.unique(np.stack([np.concatenate(side) for side in zip(*pairs, strict=True)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in np.ascontiguousarray(both)], ["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        if batch.num_rows:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1])
            if whole:
                yield linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield linked(keys, prints)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = candidate_keys(batch.column(0).to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], ["key", "print"])


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: `print` (its fingerprint as a long) and `component_id`.

    Fingerprints link when they differ in at most four bits; a component is named by the smallest
    document id that links reach.  Texts without words, null ones included, have fingerprint zero
    and link like any other.  Equal fingerprints are compared once, however many documents share
    them.  Rows without an id stay in the result but name no component.
    """
    kind = StructType([StructField("print", LongType())])
    found, name = with_result(
        docs.select(doc_id, text),
        text,
        kind,
        lambda part: pa.StructArray.from_arrays([pa.array(fingerprints(part, shingle).view(np.int64))], ["print"]),
    )
    prints = detach(found.select(F.col(doc_id).alias("id"), f"{name}.print"))
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    # A fixed number of partitions, since each small fingerprint becomes about a hundred keys.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = distinct.select("print").repartition(parts, "print").mapInArrow(_keys, "key long, print long")
    links = (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _link(batches, MAX_BITS), "a long, b long")
    )
    groups = connected_components(links.distinct()).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(lowest, "component").select("print", "component_id")
    return prints.join(names, "print").select(F.col("id").alias(doc_id), "print", "component_id")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its fingerprint as 16 hexadecimal digits and its component."""
    return simhash_groups(docs, doc_id, text).select(
        doc_id, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each component, the one with the smallest id.

    Rows are judged by id and text, so where ids repeat, each row follows its own text and one row of
    each component stays.  Rows without an id are kept.
    """
    name = "text_hash"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    rows = docs.withColumn(name, F.xxhash64(text))
    key = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.col(name).alias("hash")))
    groups = simhash_groups(rows.select(key.alias("row"), F.col(text).alias("text")), "row", "text")
    copies = groups.filter("row > component_id").select(F.col("row.id").alias(doc_id), F.col("row.hash").alias(name))
    kept = rows.filter(F.col(doc_id).isNotNull()).join(copies, [doc_id, name], "left_anti").dropDuplicates([doc_id, name])
    return kept.select(docs.columns).union(docs.filter(F.col(doc_id).isNull()))
