"""Suffix-array de-duplication: remove every long byte string that occurs more than once.

Sorting all suffixes of the corpus would move it many times over.  This operator sorts a chosen
few and loses nothing:

- Each window of 400 bytes names the position in it with the smallest hash of 100 bytes, its
  anchor.  Equal windows name the same place, and neighbouring windows mostly name the same
  anchor, so there is about one anchor per 150 bytes.
- The first look drops anchors whose 100 bytes occur once.  Only windows at the others can repeat.
- The second look sorts, for each anchor left, the text after it and the reversed text before it
  (see `suffixes`).  A window is `d` bytes before its anchor and 400 - d after it.  It occurs
  again exactly if another anchor agrees with it that far on both sides, which the common prefixes
  of neighbours in the two orders tell.
- An anchor that occurs very often, such as one in a common line, would bring all the text around it
  into one task.  Its windows are spread over all tasks instead, by a hash of their whole 400 bytes,
  and equal ones meet there.  Two hashes with 96 bits together tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatpulse.llm import blocks as bl
from chatpulse.llm.suffixes import sort_strings
from chatpulse.llm.textarrays import byte_values, mix, span_hashes, spread, utf8

WINDOW = 400
_ANCHOR = 100
_BEFORE = WINDOW - _ANCHOR  # most bytes of a window before its anchor
CROWD = 1000  # an anchor that occurs more often has its windows spread
_OTHER_VALUES = np.random.default_rng(20240102).integers(1, 1 << 63, 256).astype(np.uint64)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, its hash, and the first and last window start that names it; in text order."""
    n = len(data) - _ANCHOR + 1
    sizes = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    windows = np.repeat(offsets[:-1], sizes) + spread(sizes)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    at = np.arange(n)
    hashes = span_hashes(byte_values(data), at, at + _ANCHOR)
    # The hash above the position: the smallest is the first of those with the smallest hash.
    low = np.uint64((1 << n.bit_length()) - 1)
    width = _BEFORE + 1
    ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    ranked[:n] = (hashes & ~low) | at.astype(np.uint64)
    rows = ranked.reshape(-1, width)
    until = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    named = (np.minimum(since[windows], until[windows + _BEFORE]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(named, prepend=-1))
    last = np.append(first[1:], len(named)) - 1
    anchors = named[first]
    # As the smallest of many, these hashes are small; mixed again, they spread over all buckets.
    return anchors, mix(hashes[anchors]), windows[first], windows[last]


class _Block:
    """The anchors of a block of documents."""

    def __init__(self, body: bytes):
        self.ids, texts = bl.unpack(body)
        self.data, self.offsets = utf8(texts)
        self.at, hashes, self.low, self.high = _anchors(self.data, self.offsets)
        self.hashes, self.which, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)

    def keep_shared(self, answers: np.ndarray) -> None:
        """Keep anchors that occur elsewhere, and list their distinct surroundings."""
        kept = np.flatnonzero((answers[1] | (self.counts > 1))[self.which])
        self.at, self.low, self.high = self.at[kept], self.low[kept], self.high[kept]
        hashes = self.hashes[self.which[kept]]
        doc = np.searchsorted(self.offsets, self.at, "right") - 1
        begin = np.maximum(self.at - _BEFORE, self.offsets[doc])
        end = np.minimum(self.at + WINDOW, self.offsets[doc + 1])
        around = mix(span_hashes(byte_values(self.data), begin, end) + (self.at - begin).astype(np.uint64))
        _, first, which, counts = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
        order = np.lexsort((around[first], hashes[first]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.place, first = place[which], first[order]
        self.keys, self.repeated = hashes[first], counts[order] > 1
        self.begin, self.anchor, self.end = begin[first], self.at[first], end[first]
        self.least, self.most = self.anchor - self.high[first], self.anchor - self.low[first]
        self.sizes = self.most - self.least + 1
        self.crowded = answers[0][self.which[kept]][first]
        self._list_windows()

    def _list_windows(self) -> None:
        """The distinct windows of crowded anchors, sorted by hash."""
        sizes = self.sizes[self.crowded]
        starts = np.repeat((self.anchor - self.least)[self.crowded], sizes) - spread(sizes)
        hashes = span_hashes(byte_values(self.data), starts, starts + WINDOW)
        self.windows, first, self.window, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        self.window_repeated, starts = counts > 1, starts[first]
        checks = span_hashes(_OTHER_VALUES[self.data], starts, starts + WINDOW)
        self.window_checks = (checks >> np.uint64(32)).astype(np.int64)


def _list_anchors(body: bytes, answers: list, buckets: int) -> Iterator[tuple[int, bytes]]:
    block = _Block(body)
    return bl.list_keys(block.hashes, block.counts, buckets)


def _list_surroundings(body: bytes, answers: list, buckets: int) -> Iterator[tuple[int, bytes]]:
    block = _Block(body)
    block.keep_shared(bl.read_answers(answers[0], block.hashes, buckets))
    sparse = ~block.crowded
    begin, anchor, end = block.begin[sparse], block.anchor[sparse], block.end[sparse]
    whole, at = block.data.tobytes(), bl.in_buckets(block.keys[sparse], buckets)
    numbers = np.stack([anchor - begin, end - anchor, block.least[sparse], block.most[sparse]]).astype(np.uint16)
    windows = dict(bl.list_keys(block.windows, block.window_checks, buckets))
    for bucket, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        around = b""
        if b > a:
            text = b"".join(whole[x:y] for x, y in zip(begin[a:b].tolist(), end[a:b].tolist(), strict=True))
            part = bl.squeeze(numbers[:, a:b].ravel())
            around = len(part).to_bytes(8, "little") + part + bl.squeeze(np.frombuffer(text, np.uint8))
        if around or bucket in windows:
            yield bucket, len(around).to_bytes(8, "little") + around + windows.get(bucket, b"")


def _judge_windows(entries: list[bytes]) -> list[np.ndarray]:
    """Per entry, for each window of crowded anchors: whether another entry has it."""
    keys, checks = zip(*map(bl.read_keys, entries), strict=True)
    ends = np.cumsum([len(k) for k in keys])
    keys, checks = np.concatenate(keys), np.concatenate(checks)
    order = np.lexsort((checks, keys))
    same = (np.diff(keys[order]) == 0) & (np.diff(checks[order]) == 0)
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return np.split(again, ends[:-1])


def _judge(entries: list[bytes]) -> list[bytes]:
    """Per entry, one bit for each window: those around its other anchors, then those of crowded ones."""
    cuts = [8 + int.from_bytes(entry[:8], "little") for entry in entries]
    bits = [[] for _ in entries]
    for judge, parts in (
        (_judge_surroundings, [entry[8:cut] for entry, cut in zip(entries, cuts, strict=True)]),
        (_judge_windows, [entry[cut:] for entry, cut in zip(entries, cuts, strict=True)]),
    ):
        some = [i for i, part in enumerate(parts) if part]
        for i, found in zip(some, judge([parts[i] for i in some]) if some else [], strict=True):
            bits[i].append(found)
    return [bl.squeeze(np.packbits(np.concatenate(found))) for found in bits]


def _judge_surroundings(entries: list[bytes]) -> list[np.ndarray]:
    """Per entry, for each window of each anchor: whether the window occurs again."""
    after, before, ranges = [], [], []
    for entry in entries:
        cut = 8 + int.from_bytes(entry[:8], "little")
        numbers = bl.unsqueeze(entry[8:cut], np.uint16).reshape(4, -1).astype(np.int64)
        text, at = bl.unsqueeze(entry[cut:], np.uint8).tobytes(), 0
        for left, right in zip(*numbers[:2].tolist(), strict=True):
            before.append(text[at : at + left][::-1])
            after.append(text[at + left : at + left + right])
            at += left + right
        ranges.append(numbers[2:])
    least, most = np.concatenate(ranges, axis=1)
    n, sizes = len(after), most - least + 1
    first = np.cumsum(sizes) - sizes
    again = np.zeros(int(sizes.sum()), bool)
    (after_order, after_shared), (before_order, before_shared) = sort_strings(after), sort_strings(before)
    after_place, before_place = np.argsort(after_order), np.argsort(before_order)
    for d in range(int(least.min()), int(most.max()) + 1):
        own = np.flatnonzero((least <= d) & (d <= most))
        right = np.cumsum(after_shared < WINDOW - d)[after_place[own]]
        left = np.cumsum(before_shared < d)[before_place[own]]
        both = right * (n + 1) + left
        order = np.argsort(both)
        same = both[order][1:] == both[order][:-1]
        again[(first[own] + d - least[own])[order[1:][same]]] = True
        again[(first[own] + d - least[own])[order[:-1][same]]] = True
    ends = np.cumsum([int((r[1] - r[0] + 1).sum()) for r in ranges])
    return np.split(again, ends[:-1])


def _clean(body: bytes, answers: list, buckets: int) -> pa.RecordBatch:
    block = _Block(body)
    block.keep_shared(bl.read_answers(answers[0], block.hashes, buckets))
    sizes, sparse = block.sizes, ~block.crowded
    sums = np.concatenate([[0], np.cumsum(sizes[sparse])])[bl.in_buckets(block.keys[sparse], buckets)]
    counts = np.stack([np.diff(sums), np.diff(bl.in_buckets(block.windows, buckets))], axis=1)
    around, windows = [np.zeros(0, bool)], [np.zeros(0, bool)]
    for answer, (n, m) in zip(answers[1], counts[counts.any(axis=1)].tolist(), strict=True):
        bits = np.unpackbits(bl.unsqueeze(answer, np.uint8), count=n + m).astype(bool)
        around.append(bits[:n])
        windows.append(bits[n:])
    again = np.repeat(block.repeated, sizes)
    crowded = np.repeat(block.crowded, sizes)
    again[~crowded] |= np.concatenate(around)
    again[crowded] |= (np.concatenate(windows) | block.window_repeated)[block.window]
    # From surroundings back to every anchor that has them, and on to its windows.
    sizes_at = sizes[block.place]
    step = spread(sizes_at)
    found = again[np.repeat((np.cumsum(sizes) - sizes)[block.place], sizes_at) + step]
    starts = (np.repeat(block.high, sizes_at) - step)[found]
    cover = np.zeros(len(block.data) + WINDOW + 1, np.int64)
    cover[starts] += 1
    cover[starts + WINDOW] -= 1  # `starts` holds no position twice
    removed = np.cumsum(cover)[: len(block.data)] > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edge = block.offsets[:-1][block.offsets[:-1] < len(removed)]
    begins[edge] = removed[edge]
    n_removed, n_spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]) for x in (removed, begins))
    left = np.concatenate([[0], np.cumsum(~removed)])[block.offsets]
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(block.data[~removed])]
    )
    return pa.RecordBatch.from_arrays(
        [block.ids, pa.array(np.diff(block.offsets)), pa.array(n_removed), pa.array(n_spans), kept.cast(pa.binary())],
        ["id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per document: `n_bytes`, `n_removed`, `n_spans` (runs removed) and `kept` (binary).

    A byte goes if a string of 400 bytes over it also starts anywhere else, in the same document or
    another; every occurrence goes, and strings are judged on the texts as they came.  Null texts
    are empty.  Rows are judged one by one, so repeated or missing ids change nothing.  `crowd` moves
    work between tasks and leaves the result as it is.
    """
    packed = bl.pack_blocks(docs, doc_id, text)
    asked = bl.ask(bl.ask(packed, _list_anchors, partial(bl.judge_keys, crowd=crowd)), _list_surroundings, _judge)
    buckets = bl.bucket_count(docs.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, answers in zip(batch.column("body"), batch.column("answers"), strict=True):
                yield _clean(body.as_py(), answers.as_py(), buckets)

    kept = asked.mapInArrow(clean, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", doc_id)
