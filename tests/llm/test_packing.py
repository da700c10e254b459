"""Packing: token ids against the tokenizers library, and sequences filled without gaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatpulse.llm.packing import END_ID, first_fit_decreasing, pack_documents


def made_up_docs() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["the", "naïve", "cafés", "Sch", "it's", "x=3.14", "###", "a\tb", " ", "日本語", "🙂", "<|endoftext|>", "don't\n"]
    docs: dict[int, str | None] = {0: None, 1: "", 2: " ", 3: "  two  spaces ", 4: "\n \n", 5: " lead", 6: "end \n x"}
    for d in range(7, 150):
        glue = rng.choice([" ", " ", " ", "\n", "  "])
        docs[d] = glue.join(rng.choice(words) for _ in range(rng.choice([1, 30, 300, 3000])))
    return docs


def test_pieces_and_sequences(spark):
    docs = made_up_docs()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    rows = pack_documents(frame, group_pieces=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(docs)
    for d, pieces in by_doc.items():
        ids = [*tokenizer.encode(docs[d] or "", add_special_tokens=False).ids, END_ID]
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("sizes", [[], [5], [3, 7, 7, 3, 10, 1], [1] * 33, [6, 5, 4, 4, 1]])
def test_first_fit_decreasing(sizes):
    bins, offsets = first_fit_decreasing(sizes, 10)
    free, expected = [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        expected[item] = next((b for b, room in enumerate(free) if room >= sizes[item]), len(free))
        free += [10] * (expected[item] == len(free))
        free[expected[item]] -= sizes[item]
    assert bins == expected
    assert len(set(zip(bins, offsets, strict=True))) == len(sizes)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
