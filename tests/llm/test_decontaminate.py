"""Benchmark passages in documents against a direct search, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from chatpulse.llm import decontaminate


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(40)] + ["Éa", "ça"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([4, 13, 14, 60])))) for i in range(30)]
    items += [(30, None), (31, "-- !"), (32, "unseen"), (3, items[7][1]), (33, items[7][1]), (None, "w1")]
    docs = [(0, None, "x"), (1, "", "x"), (2, "?!", "x"), (3, items[4][1].upper(), "x")]
    for d in range(4, 120):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 20, 300]))) for _ in range(2)]
        parts.insert(1, rng.choice(["", items[rng.randrange(30)][1].replace(" ", ", ")]))
        docs.append((d, "\n".join(parts), "x"))
    return docs, items


def expected(docs: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    out = {}
    for d, text, _ in docs:
        own, hit, names = words(text), set(), set()
        for name, body in items:
            item = words(body)
            n = min(13, len(item))
            passages = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n and name is not None else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in passages:
                    hit.update(range(k, k + n))
                    names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[d] = (len(own), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(own))
    return out


@pytest.mark.parametrize("block_bytes", [10_000_000, 600])
def test_hits_match_a_direct_search(spark, block_bytes):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string, result string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(frame, benchmark, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found.collect()}
    assert got == (want := expected(docs, items))
    kept = decontaminate.drop_contaminated(frame, benchmark, block_bytes=block_bytes)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, x in want.items() if not x[4]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, items).first().n_hit == 0
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
