"""The hash tree against a direct statement of its rule, on documents made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from chatpulse.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc: tuple, text: str | None) -> str:
    values = [None if v is None else str(v) for v in (*doc[:4], text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top hash, and the hashes before and after each node's way up to it."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for run in runs:
            for at in range(run, min(run + 3, len(nodes))):
                for i in under[at]:
                    steps[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
        nodes, under = [sha("".join(nodes[r : r + 3])) for r in runs], [sum(under[r : r + 3], []) for r in runs]
    return nodes[0], steps


def expected(docs: list[tuple]) -> list[tuple]:
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((d for d in docs if d[1] == s), key=lambda d: (d[0], leaf(d, d[4]))) for s in sources]
    tops = [climb([leaf(d, d[4]) for d in group]) for group in groups]
    root, higher = climb([top for top, _ in tops])
    out = []
    for group, (subroot, steps), last in zip(groups, tops, higher, strict=True):
        for doc, own in zip(group, steps, strict=True):
            folded = leaf(doc, doc[5])
            for before, after in own + last:
                folded = sha(before + folded + after)
            proof = sha("".join(b + a for b, a in own + last))
            out.append((doc[0], leaf(doc, doc[4]), subroot, root, proof, folded, folded == root))
    return sorted(out)


COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, found string, leaf string"


def made_up_docs() -> list[tuple]:
    rng = random.Random(3)
    docs = []
    for i in range(900):
        source = "busy" if i % 3 else rng.choice([None, "", "é", "z", "Z"])
        text = rng.choice([None, "", "a\nb", f"text {i}\n", "long " * 2000])
        found = text.replace("\n", "") if text and i % 2 else text
        docs.append((i * 7 % 901, source, rng.choice([None, "en"]), rng.choice([None, i]), text, found, "other"))
    docs.append((5000, "alone", None, None, None, "", "other"))  # null is not an empty text
    return docs + [docs[4], docs[4], docs[5]]


@pytest.mark.parametrize("docs", [made_up_docs(), made_up_docs()[:1]])
def test_manifest_matches_the_rule(spark, docs):
    frame = spark.createDataFrame(docs, COLUMNS).repartition(5)
    assert sorted(map(tuple, merkle.check_texts(frame, "found").collect())) == expected(docs)


def test_trees_of_several_tiers(spark, monkeypatch):
    """Blocks of three leaves: nine hundred documents then need several tiers of blocks."""
    monkeypatch.setattr(merkle, "LEVELS", 3)
    monkeypatch.setattr(merkle, "BLOCK", 27)
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, COLUMNS)
    assert sorted(map(tuple, merkle.check_texts(frame, "found").collect())) == expected(docs)


def test_no_documents(spark):
    assert merkle.check_texts(spark.createDataFrame([], COLUMNS), "found").collect() == []
