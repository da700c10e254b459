"""Removal of repeated byte strings against a direct statement of the rule, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from chatpulse.llm import blocks, repeats
from chatpulse.llm.repeats import CROWD, WINDOW, remove_repeats


def expected(docs: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    texts = {d: (t or "").encode() for d, t in docs.items()}
    seen = Counter(t[i : i + WINDOW] for t in texts.values() for i in range(len(t) - WINDOW + 1))
    out = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - WINDOW + 1):
            if seen[t[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        runs = sum(len(part) > 0 for part in bytes(gone).split(b"\0"))
        out[d] = (len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


def made_up_docs(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)

    def prose(n: int) -> str:
        return "".join(rng.choice("aeinrst é") for _ in range(n))

    shared = [prose(n) for n in (390, 399, 400, 401, 420, 700, 1500)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: "a" * 1200, 3: "a" * 401, 4: "a" * 400, 5: "xyz" * 300}
    for d in range(6, 40):
        parts = [prose(rng.randrange(300)) for _ in range(3)]
        parts[1:1] = rng.sample(shared, 2)
        docs[d] = "".join(parts)
    for d in range(40, 60):  # near copies with a few changed letters
        text = list(docs[10] or "")
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "#"
        docs[d] = "".join(text)
    docs[60] = docs[11]
    return docs


@pytest.mark.parametrize("crowd", [CROWD, 8, 0])
def test_repeats_match_the_rule(spark, crowd):
    docs = made_up_docs(11)
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id long, text string, kept int")
    rows = remove_repeats(frame.repartition(5), crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected(docs)


def test_text_around_a_common_line_is_spread(spark):
    rng = random.Random(5)

    def prose(n: int) -> str:
        return "".join(rng.choice("aeinrst ") for _ in range(n))

    line = prose(200)
    frame = spark.createDataFrame([(d, prose(400) + line + prose(400)) for d in range(1000)], "doc_id long, text string")
    packed = blocks.pack_blocks(frame, "doc_id", "text")
    sizes, buckets = Counter(), blocks.bucket_count(spark)
    for row in blocks.ask(packed, repeats._list_anchors, partial(blocks.judge_keys, crowd=50)).collect():
        for bucket, entry in repeats._list_surroundings(row.body, row.answers, buckets):
            sizes[bucket] += len(entry)
    assert len(sizes) == buckets
    assert max(sizes.values()) < 2 * min(sizes.values())
    assert all(r.n_removed == 0 for r in remove_repeats(frame, crowd=50).collect())


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
