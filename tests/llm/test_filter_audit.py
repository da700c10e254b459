"""The filter audit against filters that really run one after another, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from chatpulse.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, part string, n long"
LABELS = "doc_id long, quality int, toxic int"


def made_up_docs() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " ", " one word", "X" * 40, "$ " * 120, "long " * 100]
    for _ in range(60):
        words = [rng.choice(["Word", "w", "É", "%"]) + str(rng.randrange(150)) for _ in range(rng.randrange(60, 200))]
        texts.append(rng.choice([" ", "\n", "\x0b"]).join(words).replace("%", rng.choice(["", "%"])))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "other", 1) for i in range(300)]
    return docs + [docs[7], docs[7]]  # rows that are repeated whole


def fails(doc: tuple, first: dict[str, int]) -> set[str]:
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": first[text] < doc[0],
    }
    return {letter for letter, failed in found.items() if failed}


def expected(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> set[tuple]:
    first: dict[str, int] = {}
    for doc in docs:
        first[doc[1] or ""] = min(doc[0], first.get(doc[1] or "", doc[0]))
    parts = defaultdict(list)
    for doc in docs:
        parts[doc[2] or ""].append((fails(doc, first), *labels.get(doc[0], (None, None))))
    rows, shapley = [], defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                failing = sum(letter in m[0] for m in members)
                left = [m for m in left if letter not in m[0]]
                shapley[part, letter] += len(gone)
                counts = (len(left), len(gone), failing - len(gone), sum(m[0] == {letter} for m in members))
                lost = (sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone))
                rows.append((part, "".join(order), step, *counts, *lost, letter))
    return {(*row[:-1], shapley[row[0], row[-1]]) for row in rows}


def test_audit_equals_running_the_filters(spark):
    docs = made_up_docs()
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 300, 2)}
    frame = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None)], LABELS)
    got = list(map(tuple, audit_filters(spark.createDataFrame(docs, DOCS), frame).collect()))
    assert len(got) == len(set(got)) == 3 * 600
    assert set(got) == expected(docs, labels)


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).collect() == []
