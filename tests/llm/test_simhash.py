"""SimHash groups against fingerprints and links computed one by one, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from chatpulse.llm import simhash


def brute_print(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def made_up_docs() -> dict[int, str | None]:
    rng = random.Random(1)
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "É é"}
    for d in range(6, 400):
        if d % 3 and d > 20:
            words = (docs[rng.randrange(6, d)] or "").split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"Changed{d}"
        else:
            words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 60, 200]))]
        docs[d] = rng.choice([" ", "\t", "  "]).join(words)
    return docs


def test_groups_match_all_pairs(spark):
    docs = made_up_docs()
    prints = {d: brute_print(t) for d, t in docs.items()}
    component = {d: d for d in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            low = min(component[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= low < component[a]
            component[a] = min(low, component[a])
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs.items()], "doc_id long, text string, print int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(frame.repartition(3)).collect()}
    assert got == {d: (f"{prints[d]:016x}", component[d]) for d in docs}
    kept = simhash.drop_near_copies(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_repeated_ids_are_judged_row_by_row(spark):
    rng = random.Random(4)
    one, two, three = (" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(3))
    rows = [(1, one), (1, one), (1, one.upper()), (2, one), (2, two), (3, two), (3, three), (None, one), (None, one)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = sorted((r.doc_id, r.text.lower()) for r in kept if r.doc_id is not None)
    assert named == [(1, one), (2, two), (3, three)]
    assert [r.text for r in kept if r.doc_id is None] == [one, one]


def test_four_errors_leave_a_common_key():
    rng = random.Random(9)
    for _ in range(500):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), 4):
            other ^= 1 << bit
        keys, owners = simhash.candidate_keys(np.array([one, other], np.uint64))
        assert set(keys[owners == one]) & set(keys[owners == other])


def test_no_documents(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
