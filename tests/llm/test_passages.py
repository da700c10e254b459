"""Passage removal against a direct statement of the rule, on small made-up texts."""

from __future__ import annotations

import random
import re

from chatpulse.llm.passages import WINDOW, remove_repeated_passages


def expected(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - WINDOW + 1):
            first.setdefault(tuple(words[d][i : i + WINDOW]), d)
    out = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - WINDOW + 1):
            if first[tuple(own[i : i + WINDOW])] < d:
                gone.update(range(i, i + WINDOW))
        out[d] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def made_up_docs(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(60)]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 20, 40, 90)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: " ".join(shared[1]), 4: "a " * 500}
    for d in range(5, 60):
        parts = [[rng.choice(vocabulary) for _ in range(rng.randrange(30))] for _ in range(3)]
        parts[1:1] = rng.sample(shared, 2)
        docs[d] = rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)
    docs[70], docs[71] = docs[9], "a " * 300 + "b"
    return docs


def test_passages_match_the_rule(spark):
    docs = made_up_docs(7)
    rows = [(d, t, "kept as it is") for d, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(frame).collect()}
    assert got == expected(docs)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
