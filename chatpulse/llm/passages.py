"""Substring de-duplication over words: remove passages that an earlier document already has.

A passage is 13 consecutive words.  Comparing all of them would ship a hash for every word of the
corpus, so the first look compares anchors only: hashes of 7 words at the positions whose
remainder modulo 7 is 0, 1 or 3.  These remainders are a difference cover: for any two positions
there is a shift below 7 that brings both onto cover positions.  Two equal passages therefore
share an anchor at the same place in both, wherever they lie in their documents.

The second look extends: a 13-word window is compared as a whole if some anchor inside it occurs
in another document too.  A window without such an anchor cannot be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatpulse.llm import blocks as bl
from chatpulse.llm.textarrays import NOT_SPACE, span_hashes, utf8, word_bounds, word_hashes

WINDOW = 13
_PERIOD = 7
_COVER = (0, 1, 3)
_KEY_BITS = np.uint64(16)  # low bits that the first look leaves out: it only has to rule out


class _Block:
    """The words of a block, with document ids to compare."""

    def __init__(self, body: bytes):
        self.ids, self.texts = bl.unpack(body)
        self.data, offsets = utf8(self.texts)
        self.starts, self.ends, self.firsts = word_bounds(self.data, offsets, NOT_SPACE)
        self.words = word_hashes(self.data, self.starts, self.ends)
        sizes = np.diff(self.firsts)
        self.doc = np.repeat(bl.order_ids(self.ids), sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.firsts[:-1], sizes)
        self.left = np.repeat(self.firsts[1:], sizes) - np.arange(len(self.words))

    def anchors(self) -> "_Keys":
        at = np.flatnonzero(np.isin(self.place % _PERIOD, _COVER) & (self.left >= WINDOW - _PERIOD + 1))
        return _Keys(span_hashes(self.words, at, at + _PERIOD) >> _KEY_BITS << _KEY_BITS, at, self.doc[at])

    def windows(self, anchors: "_Keys", answers: np.ndarray) -> "_Keys":
        """Windows with an anchor that occurs in more than one document."""
        shared = np.zeros(len(self.words), np.int64)
        shared[anchors.at] = (answers[1] | anchors.in_several)[anchors.which]
        sums = np.concatenate([[0], np.cumsum(shared)])
        at = np.flatnonzero(self.left >= WINDOW)
        at = at[sums[at + _PERIOD] > sums[at]]
        return _Keys(span_hashes(self.words, at, at + WINDOW), at, self.doc[at])


class _Keys:
    """Hashes at positions of a block: the distinct ones, sorted, with the smallest document each."""

    def __init__(self, hashes: np.ndarray, at: np.ndarray, doc: np.ndarray):
        self.at, self.doc = at, doc
        self.keys, self.which = np.unique(hashes, return_inverse=True)
        self.lowest = np.full(len(self.keys), np.iinfo(np.int64).max)
        np.minimum.at(self.lowest, self.which, doc)
        self.in_several = np.zeros(len(self.keys), bool)
        self.in_several[self.which[doc != self.lowest[self.which]]] = True

    def repeated(self, answers: np.ndarray) -> np.ndarray:
        """Positions whose hash also occurs in a document with a smaller id."""
        return self.at[answers[0][self.which] | (self.doc > self.lowest[self.which])]


def _list_anchors(body: bytes, answers: list, buckets: int) -> Iterator[tuple[int, bytes]]:
    anchors = _Block(body).anchors()
    return bl.list_keys(anchors.keys, anchors.lowest, buckets)


def _list_windows(body: bytes, answers: list, buckets: int) -> Iterator[tuple[int, bytes]]:
    block = _Block(body)
    anchors = block.anchors()
    windows = block.windows(anchors, bl.read_answers(answers[0], anchors.keys, buckets))
    return bl.list_keys(windows.keys, windows.lowest, buckets)


def _clean(body: bytes, answers: list, buckets: int) -> pa.RecordBatch:
    block = _Block(body)
    anchors = block.anchors()
    windows = block.windows(anchors, bl.read_answers(answers[0], anchors.keys, buckets))
    cover = np.zeros(len(block.words) + 1, np.int64)
    at = windows.repeated(bl.read_answers(answers[1], windows.keys, buckets))
    cover[at] += 1
    cover[at + WINDOW] -= 1  # `at` holds no position twice
    removed = np.cumsum(cover)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(removed)])[block.firsts]
    whole, kept = block.data.tobytes(), np.flatnonzero(~removed)
    words = [whole[a:b] for a, b in zip(block.starts[kept].tolist(), block.ends[kept].tolist(), strict=True)]
    firsts = np.searchsorted(kept, block.firsts).tolist()
    texts = [b" ".join(words[a:b]).decode() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [block.ids, pa.array(np.diff(block.firsts)), pa.array(np.diff(before)), pa.array(texts, pa.string())],
        ["id", "n_words", "n_removed", "kept"],
    )


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `n_words`, `n_removed` and `kept`, its remaining words.

    A word goes if a window of 13 words over it also starts in a document with a smaller id; the
    windows are judged on the texts as they came.  Words are runs of characters other than ASCII
    white space; kept words are joined by one space.  Null and empty texts have no words.  Rows
    with equal ids count as one document, rows without an id as later than all others.
    """
    packed = bl.pack_blocks(docs, doc_id, text)
    asked = bl.ask(bl.ask(packed, _list_anchors, bl.judge_keys), _list_windows, bl.judge_keys)
    buckets = bl.bucket_count(docs.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, answers in zip(batch.column("body"), batch.column("answers"), strict=True):
                yield _clean(body.as_py(), answers.as_py(), buckets)

    kept = asked.mapInArrow(clean, "id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("id", doc_id)
