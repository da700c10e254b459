"""Benchmark decontamination: find benchmark passages that occur word for word in documents.

Each task builds a suffix array over the words of its slice of documents and looks up every
benchmark passage in it by binary search.  A passage is 13 consecutive words of an item, or the
whole item when it has fewer.  The benchmark is the query set: it is shipped to the tasks in
blocks of bounded size, and each block is looked up in all documents.  Documents are never
shuffled or collected for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from chatpulse.llm.textarrays import (
    ALPHANUMERIC,
    LOWER,
    spread,
    utf8,
    with_result,
    word_bounds,
    word_hashes,
)

WINDOW = 13
BLOCK_BYTES = 8_000_000  # benchmark text shipped to every task at once
_SHALLOW = 3  # words that the first sort looks at

_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField(
            "spans",
            ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])),
        ),
        StructField("items", ArrayType(StringType())),
    ]
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text starts among them."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    return word_hashes(data, starts, ends), firsts


def _rows(words: np.ndarray, at: np.ndarray, stop: np.ndarray, depth: int) -> np.ndarray:
    """`depth` words from each position on, zero from `stop` on."""
    where = at[:, None] + np.arange(depth)
    return np.where(where < stop[:, None], words[np.minimum(where, len(words) - 1)], np.uint64(0))


def _shallow(rows: np.ndarray, fill: int = 0) -> np.ndarray:
    """The first words of each row as one sortable number; `fill` stands for missing words."""
    key = np.zeros(len(rows), np.uint64)
    for k in range(_SHALLOW):
        part = rows[:, k] >> np.uint64(43)
        key = (key << np.uint64(21)) | np.where(rows[:, k] == 0, np.uint64(fill), part)
    return key


def _text_keys(rows: np.ndarray) -> np.ndarray:
    """Rows as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * rows.shape[1]}").ravel()


class Passages:
    """The distinct passages of a block of benchmark items, ready for binary search."""

    def __init__(self, items: list[str], texts: pa.Array, window: int):
        words, firsts = _words(texts)
        n = np.diff(firsts)
        counts = np.where(n > 0, np.maximum(n - window + 1, 1), 0)
        at = np.repeat(firsts[:-1], counts) + spread(counts)
        owner = np.repeat(np.arange(len(items)), counts)
        stop = np.minimum(at + window, np.repeat(firsts[1:], counts))
        rows = _rows(words, at, stop, max(window, _SHALLOW)) if len(at) else np.zeros((0, max(window, _SHALLOW)), np.uint64)
        keys, where = np.unique(_text_keys(rows), return_inverse=True)
        first = np.zeros(len(keys), np.int64)
        first[where] = np.arange(len(where))
        self.rows, self.length = rows[first], (stop - at)[first]
        order = np.argsort(where, kind="stable")
        self.owners, self.owner_at = owner[order], np.searchsorted(where[order], np.arange(len(keys) + 1))
        self.items, self.window = np.array(items, object), window
        self.low, self.high = _shallow(self.rows), _shallow(self.rows, (1 << 21) - 1)
        self.from_key = _text_keys(self.rows)
        self.to_key = _text_keys(np.where(self.rows == 0, np.uint64(2**64 - 1), self.rows))

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Per text: its number of words, the word spans that passages cover, and their items."""
        words, firsts = _words(texts)
        doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
        at, passage = self._matches(words, firsts[1:][doc])
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + self.length[passage], -1)
        hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
        # A span also ends where its text ends.
        edge = np.zeros(len(hit) + 1, bool)
        edge[firsts] = True
        begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[: len(words)]))
        ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1 : len(words) + 1])) + 1
        pairs = np.unique(doc[at] * np.int64(len(self.low) + 1) + passage)
        owner_doc, passage = pairs // (len(self.low) + 1), pairs % (len(self.low) + 1)
        counts = self.owner_at[passage + 1] - self.owner_at[passage]
        owners = self.owners[np.repeat(self.owner_at[passage], counts) + spread(counts)]
        pairs = np.unique(np.repeat(owner_doc, counts) * np.int64(len(self.items) + 1) + owners)
        item_doc, items = pairs // (len(self.items) + 1), self.items[pairs % (len(self.items) + 1)]
        shift = firsts[:-1][doc[begins]]
        spans = pa.StructArray.from_arrays([pa.array(begins - shift), pa.array(ends - shift)], ["start", "end"])
        every = np.arange(len(texts) + 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(firsts)),
                pa.ListArray.from_arrays(np.searchsorted(doc[begins], every).astype(np.int32), spans),
                pa.ListArray.from_arrays(
                    np.searchsorted(item_doc, every).astype(np.int32), pa.array(items, pa.string())
                ),
            ],
            ["n_words", "spans", "items"],
        )

    def _matches(self, words: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (position, passage) where the passage occurs.

        The suffix array is sorted by its first words only; suffixes that share these with no
        passage are never compared further, and the rest are sorted to the passage length.
        """
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.low):
            return none, none
        keys = _shallow(_rows(words, np.arange(len(words)), stop, _SHALLOW))
        order = np.argsort(keys)
        keys = keys[order]
        marks = np.zeros(len(keys) + 1, np.int64)
        np.add.at(marks, np.searchsorted(keys, self.low), 1)
        np.add.at(marks, np.searchsorted(keys, self.high, "right"), -1)
        suffixes = order[np.cumsum(marks)[:-1] > 0]
        if not len(suffixes):
            return none, none
        deep = _text_keys(_rows(words, suffixes, stop[suffixes], self.rows.shape[1]))
        deep_order = np.argsort(deep)
        suffixes, deep = suffixes[deep_order], deep[deep_order]
        low = np.searchsorted(deep, self.from_key)
        counts = np.searchsorted(deep, self.to_key, "right") - low
        return suffixes[np.repeat(low, counts) + spread(counts)], np.repeat(np.arange(len(low)), counts)


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[tuple[list[str], pa.Array]]:
    """Benchmark items in blocks of about `limit` bytes of text."""
    items, texts, size = [], [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text))
    for name, body in rows.filter(F.col(item).isNotNull()).toLocalIterator(prefetchPartitions=True):
        if items and size + len(body or "") > limit:
            yield items, pa.array(texts, pa.string())
            items, texts, size = [], [], 0
        items.append(name)
        texts.append(body)
        size += len((body or "").encode())
    yield items, pa.array(texts, pa.string())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """`docs` with one struct column more (its name is returned too): n_words, spans, items.

    `spans` are the runs of words inside passages of `window` benchmark words, `items` the ids of
    the items they belong to, as text.  Null texts have no words; items without an id are left
    out; repeated items count once.  Each row is judged by itself, so repeated or null document
    ids do no harm.
    """
    name, found = "", docs
    for k, (items, texts) in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        passages = docs.sparkSession.sparkContext.broadcast(Passages(items, texts, window))
        found, more = with_result(found, text, _FOUND, lambda part, p=passages: p.value.find(part))
        if k:
            both = F.struct(
                F.col(name).n_words.alias("n_words"),
                F.concat(F.col(name).spans, F.col(more).spans).alias("spans"),
                F.array_union(F.col(name).items, F.col(more).items).alias("items"),
            )
            found = found.withColumn(name, both).drop(more)
        else:
            name = more
    return found, name


def hit_words(spans) -> F.Column:
    """Number of words inside the spans, which may overlap."""
    step = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen.until, span.end).alias("until"),
            (seen.total + F.greatest(F.lit(0).cast("long"), span.end - F.greatest(seen.until, span.start))).alias("total"),
        ),
    )
    return step.total


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and of which items.

    A document is contaminated when passages cover at least a twentieth of its words.
    """
    found, name = find_passages(docs.select(doc_id, options.get("text", "text")), benchmark, **options)
    hits = found.select(doc_id, f"{name}.*").withColumn("n_hit", hit_words(F.col("spans")))
    return hits.select(
        doc_id,
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        _contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def _contaminated(n_hit, n_words) -> F.Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` without the contaminated ones; columns stay as they are."""
    found, name = find_passages(docs, benchmark, **options)
    result = F.col(name)
    return found.filter(~_contaminated(hit_words(result.spans), result.n_words)).drop(name)
