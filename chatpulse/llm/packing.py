"""Pack documents into training sequences of a fixed number of tokens with little padding.

Documents are tokenized and cut into pieces no longer than a sequence.  The pieces are dealt into
groups at random, and each group is packed by itself with first-fit decreasing: longest piece
first, each into the first sequence with room.  A tournament tree over the free room finds that
sequence in a logarithmic number of steps.  Groups of thousands of pieces pack almost as well as
the whole corpus would, and no task needs to see more than one.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chatpulse.llm.textarrays import with_result
from chatpulse.sources.store import detach

LENGTH = 2048
GROUP_PIECES = 10_000
END_ID = 1  # closes every document
RANKS_FILE = "byte_bpe_50k.tiktoken"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
_REMEMBERED_WORDS = 500_000


class _Encoder(dict):
    """Token ids of texts as packed 32-bit numbers; remembers the ids of words seen before.

    The vocabulary never joins a space to what stands before it, so a text can be tokenized word
    by word, each with the space before it.  Where white space follows white space this does not
    hold, and the text is tokenized as a whole.
    """

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=known, special_tokens={_SPECIAL: len(known)})

    def __missing__(self, word: str) -> bytes | None:
        ids = None
        if word and not word[0].isspace():
            ids = np.array(self._encoding.encode_ordinary(" " + word), "<u4").tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SPECIAL not in text:
            first, *rest = text.split(" ")
            parts = [self[word] for word in rest]
            if None not in parts:
                return np.array(self._encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(parts)
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()


@cache
def _encoder(ranks: bytes) -> _Encoder:
    return _Encoder(ranks)


_PIECE = StructType([StructField(name, LongType()) for name in ("start", "length", "ids_crc32")])
_CUT = StructType([StructField("doc_tokens", LongType()), StructField("pieces", ArrayType(_PIECE))])


def _cut(texts: pa.Array, ranks: bytes, length: int) -> pa.StructArray:
    encoder, totals, offsets, starts, sizes, sums = _encoder(ranks), [], [0], [], [], []
    end = END_ID.to_bytes(4, "little")
    for text in texts.to_pylist():
        ids = encoder.encode(text or "") + end
        totals.append(len(ids) // 4)
        for start in range(0, totals[-1], length):
            piece = ids[4 * start : 4 * (start + length)]
            starts.append(start)
            sizes.append(len(piece) // 4)
            sums.append(crc32(piece))
        offsets.append(len(starts))
    pieces = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, sizes, sums)], _PIECE.names)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), lists], _CUT.names)


def first_fit_decreasing(sizes: list[int], room: int) -> tuple[list[int], list[int]]:
    """The bin of each item and its offset there.

    Leaf k of the tree holds the free room of bin k, every inner node the larger of its two
    children; going left whenever the left side has enough room leads to the first fitting bin.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_dir: str | None = None,
    length: int = LENGTH,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    `ids_crc32` is the checksum of its ids as little-endian 32-bit numbers, `doc_tokens` the ids of
    its document, the closing id included.  Null and empty texts are one piece with that id alone.
    Only documents longer than a sequence are cut.  Each row is packed, repeated ids too.

    `tokenizer_dir` (default: the folder in TOKENIZER_DIR) holds the vocabulary; it is read here
    and sent to the tasks, which need no such folder.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    found, name = with_result(docs.select(doc_id, text), text, _CUT, lambda part: _cut(part, ranks.value, length))
    pieces = found.select(F.col(doc_id).alias("id"), f"{name}.doc_tokens", F.inline(f"{name}.pieces"))
    pieces = detach(pieces)
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group.column("length").to_pylist(), length)
        first = group.column("group")[0].as_py() << 32
        return (
            group.drop_columns("group")
            .append_column("sequence_id", pa.array(first + np.array(bins, np.int64)))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    kind = "id {}, doc_tokens long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = dealt.groupBy("group").applyInArrow(pack, kind.format(docs.schema[doc_id].dataType.simpleString()))
    return packed.select(F.col("id").alias(doc_id), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
