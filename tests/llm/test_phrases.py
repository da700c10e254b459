"""Phrase fingerprints: shared passages, offsets, equal texts and odd ones, made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from chatpulse.llm import phrases


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstlné", k=rng.randrange(2, 9))) for _ in range(words))


def compared(spark, pairs: list[tuple]) -> list[tuple]:
    rows = [(i, a, b, "other") for i, (a, b) in enumerate(pairs)]
    frame = spark.createDataFrame(rows, "id int, text string, edited string, near_text string").repartition(3)
    out = phrases.compare_texts(frame, "text", {"edited": "edited"}).orderBy("id").collect()
    return [(r.fingerprint, r.edited_fingerprint, r.near_edited) for r in out]


def test_shared_text_counts_wherever_it_stands(spark):
    text, other = prose(1, 900), prose(2, 900)
    moved = prose(3, 7) + text
    half = text[: len(text) // 2] + other[len(text) // 2 :]
    swapped = text[len(text) // 2 :] + text[: len(text) // 2]
    near = [n for *_, n in compared(spark, [(text, moved), (text, half), (text, swapped), (text, other)])]
    assert near[0] > 0.9 and 0.35 < near[1] < 0.65 and near[2] > 0.9 and near[3] < 0.05


def test_odd_texts(spark):
    long = prose(4, 700_000)  # read in several pieces
    pairs = [
        (None, ""), ("", "word"), ("a", "a"), ("a", "b"), ("a" * 100_000, "a" * 100_000), ("short one", "short one!"),
        (long, prose(5, 3) + long), (" \n ", None),
    ]
    found = compared(spark, pairs)
    assert [n for *_, n in found[:5]] == [1, 0, 1, 0, 1]
    assert found[0][0] == found[0][1] == found[7][1]
    assert 0 < found[5][2] < 1 and found[6][2] > 0.9 and found[7][2] == 0


def test_equal_passages_are_cut_alike():
    """Inside a shared passage, all phrases but those at its ends have the same names."""
    passage = np.frombuffer(prose(6, 400).encode(), np.uint8)
    for before in (b"", b"x", b"other words ", b"aaaa"):
        names = [
            phrases.parse(phrases.byte_values(data), np.array([0, len(data)]))[0]
            for data in (passage, np.concatenate([np.frombuffer(before, np.uint8), passage]))
        ]
        shared = len(names[0]) - 4
        assert (names[0][-shared:] == names[1][-shared:]).all()


def test_texts_do_not_depend_on_their_neighbours():
    texts = [prose(i, i * 7) for i in range(40)] + ["", "zz", "é"]
    together = phrases.fingerprints(pa.array(texts))
    assert together == [phrases.fingerprints(pa.array([t]))[0] for t in texts]


def test_no_documents(spark):
    frame = spark.createDataFrame([], "text string, edited string")
    assert phrases.compare_texts(frame, "text", {"edited": "edited"}).collect() == []
