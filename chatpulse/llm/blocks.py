"""Documents packed into blocks, and an exchange that tells each block which of its keys others have.

Finding repeated passages needs several looks at the same text.  The documents are packed once
into compressed blocks of a few megabytes and written to the shared checkpoint folder.  A look
then works like this:

1. each block lists its distinct keys (hashes), sorted, with a small value for each;
2. the lists are cut into buckets by key, and one task per bucket compares all blocks' lists;
3. each block gets back one answer per key, in the order in which it listed them.

A key is listed once per block, however often it occurs, so a passage shared by a third of all
documents adds one entry per block and not one per document.  Answers are a few bits per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.textarrays import slices
from chatpulse.sources.store import detach

BLOCK_BYTES = 4_000_000
_BUCKETS_PER_PARTITION = 4
_LAST_ID = np.iinfo(np.int64).max


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array: equal bytes of all values stand together, so small numbers cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    """The array that `squeeze` got; `kind` is its type."""
    if not data:
        return np.zeros(0, kind)
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).ravel()


def pack_blocks(docs: DataFrame, doc_id: str, text: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """`docs` as rows (block, body): each body holds ids and texts of about `limit` bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        waiting, size, n = [], 0, 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            whole = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            with pa.ipc.new_stream(sink, whole.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(whole)
            return pa.RecordBatch.from_pydict({"block": [first + n], "body": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            for part in slices(batch, "text", limit):
                if waiting and size + part.nbytes > 1.5 * limit:
                    yield block()
                    waiting, size, n = [], 0, n + 1
                waiting.append(part)
                size += part.nbytes
        if sum(part.num_rows for part in waiting):
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return detach(rows.mapInArrow(pack, "block long, body binary"))


def unpack(body: bytes) -> tuple[pa.Array, pa.Array]:
    """Ids and texts of a block."""
    batch = pa.ipc.open_stream(body).read_next_batch()
    return batch.column("id"), batch.column("text")


def order_ids(ids: pa.Array) -> np.ndarray:
    """Ids as numbers to compare; a missing id comes after all others."""
    return ids.fill_null(_LAST_ID).to_numpy(zero_copy_only=False)


def bucket_count(spark: SparkSession) -> int:
    """Buckets that keys are cut into; it follows the number of shuffle partitions."""
    return _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in the sorted unsigned 64-bit `keys`; one more entry ends the last."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def ask(
    blocks: DataFrame,
    listed: Callable[[bytes, list[list[bytes]], int], Iterator[tuple[int, bytes]]],
    judge: Callable[[list[bytes]], list[bytes]],
) -> DataFrame:
    """One look: `blocks` (block, body, answers) with each block's new answers appended.

    `listed(body, answers, buckets)` yields (bucket, entries) for a block.  `judge` gets the
    entries of all blocks for one bucket and returns an answer to each.  `answers` holds one list
    per earlier look, ordered by bucket.
    """
    buckets = bucket_count(blocks.sparkSession)
    if "answers" not in blocks.columns:
        blocks = blocks.withColumn("answers", F.array().cast("array<array<binary>>"))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body, answers in zip(*batch.columns, strict=True):
                found = [x for x in listed(body.as_py(), answers.as_py(), buckets) if x[1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array([b for b, _ in found], pa.int32()),
                        "block": pa.array([block.as_py()] * len(found), pa.int64()),
                        "entries": pa.array([e for _, e in found], pa.binary()),
                    }
                )

    def judged(group: pa.Table) -> pa.Table:
        answers = judge(group.column("entries").to_pylist())
        return pa.table(
            {"bucket": group.column("bucket"), "block": group.column("block"), "answer": pa.array(answers, pa.binary())}
        )

    # A fixed number of partitions: judged by their few compressed bytes, they would be merged.
    parts = max(1, buckets // _BUCKETS_PER_PARTITION)
    asked = blocks.mapInArrow(entries, "bucket int, block long, entries binary").repartition(parts, "bucket")
    answered = asked.groupBy("bucket").applyInArrow(judged, "bucket int, block long, answer binary")
    by_block = answered.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "answer"))).answer.alias("new"))
    more = F.concat("answers", F.array(F.coalesce("new", F.array().cast("array<binary>"))))
    return blocks.join(by_block, "block", "left").select("block", "body", more.alias("answers"))


def list_keys(keys: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Entries for `judge_keys`: sorted distinct keys, each with a value such as its smallest id."""
    at = in_buckets(keys, buckets)
    for bucket, (begin, end) in enumerate(zip(at[:-1], at[1:], strict=True)):
        if end > begin:
            steps = np.diff(keys[begin:end], prepend=np.uint64(0))
            part = squeeze(steps)
            yield bucket, len(part).to_bytes(8, "little") + part + squeeze(values[begin:end])


def read_keys(entry: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of one entry of `list_keys`."""
    cut = 8 + int.from_bytes(entry[:8], "little")
    return np.cumsum(unsqueeze(entry[8:cut], np.uint64), dtype=np.uint64), unsqueeze(entry[cut:], np.int64)


def judge_keys(entries: list[bytes], crowd: int | None = None) -> list[bytes]:
    """Two bits per key: whether another block has it with a smaller value, and whether any has it.

    With `crowd`, the first bit tells instead whether the key's values add up to more than that.
    """
    keys, values = zip(*map(read_keys, entries), strict=True)
    sizes = np.cumsum([len(k) for k in keys])[:-1]
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(keys, kind="stable")
    edge = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    counts = np.diff(np.append(edge, len(keys)))
    bits = np.zeros((2, len(keys)), bool)
    if crowd is None:
        bits[0, order] = np.repeat(np.minimum.reduceat(values[order], edge), counts) < values[order]
    else:
        bits[0, order] = np.repeat(np.add.reduceat(values[order], edge) > crowd, counts)
    bits[1, order] = np.repeat(counts > 1, counts)
    return [np.packbits(part).tobytes() for part in np.split(bits, sizes, axis=1)]


def read_answers(answers: list[bytes], keys: np.ndarray, buckets: int) -> np.ndarray:
    """The two bits of `judge_keys` for each of a block's `keys`, as two rows."""
    sizes = np.diff(in_buckets(keys, buckets))
    sizes = sizes[sizes > 0]
    parts = [
        np.unpackbits(np.frombuffer(answer, np.uint8), count=2 * n).reshape(2, n)
        for answer, n in zip(answers, sizes.tolist(), strict=True)
    ]
    return np.concatenate(parts, axis=1).astype(bool) if parts else np.zeros((2, 0), bool)
