from __future__ import annotations

import os
import random

from hypothesis import given
from hypothesis import strategies as st

from chatpulse.llm.suffixes import sort_strings


def check(strings: list[bytes], shallow: int) -> None:
    order, shared = sort_strings(strings, shallow)
    ranked = [strings[i] for i in order]
    assert sorted(order.tolist()) == list(range(len(strings)))
    assert ranked == sorted(strings)
    lengths = [len(os.path.commonprefix(pair)) for pair in zip(ranked[:-1], ranked[1:], strict=True)]
    assert shared.tolist() == [-1, *lengths]


@given(st.lists(st.text("ab\0", max_size=20).map(str.encode), min_size=1, max_size=40))
def test_short_strings(strings):
    check(strings, 8)


def test_long_common_prefixes():
    rng = random.Random(3)
    strings = []
    for _ in range(300):
        text = bytearray(b"the same passage again " * 20)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = rng.randrange(256)
        strings.append(bytes(text[: rng.choice([100, 300, 460])]))
    check(strings, 64)
