"""Deep-shallow sorting of byte strings, with the common prefix length of neighbours.

Strings are first sorted by a multikey quicksort that reads eight bytes at a time, down to a
shallow depth.  Strings that still agree there usually agree much further, where comparing again
and again is wasted work: each such group goes through a blind trie, which looks at branching
bytes only and compares one whole string per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW_DEPTH = 64


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first `known` bytes are equal for sure."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    """An inner node of a blind trie: strings below it agree up to `depth`."""

    __slots__ = ("branches", "depth")

    def __init__(self, depth: int, branches: dict):
        self.depth, self.branches = depth, branches


def _blind_trie(strings: list[bytes], members: list[int], known: int) -> tuple[list[int], list[int]]:
    """Members in order, and the common prefix of each with the one before it (-1 for the first).

    Leaves are lists of equal strings.  Branches are named by a byte, or -1 where a string ends.
    """

    def branch(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    root: _Node | list[int] = [members[0]]
    for member in members[1:]:
        text, node = strings[member], root
        while isinstance(node, _Node):
            node = node.branches.get(branch(text, node.depth)) or next(iter(node.branches.values()))
        other = strings[node[0]]
        depth = common_prefix(text, other, known)
        if depth == len(text) == len(other):
            node.append(member)
            continue
        above, node = None, root
        while isinstance(node, _Node) and node.depth < depth:
            above, node = node, node.branches[branch(text, node.depth)]
        if isinstance(node, _Node) and node.depth == depth:
            node.branches[branch(text, depth)] = [member]
            continue
        split = _Node(depth, {branch(other, depth): node, branch(text, depth): [member]})
        if above is None:
            root = split
        else:
            above.branches[branch(text, above.depth)] = split
    order, shared, waiting = [], [], [(root, -1)]
    while waiting:
        node, before = waiting.pop()
        if isinstance(node, _Node):
            names = sorted(node.branches)
            waiting.extend((node.branches[name], node.depth) for name in reversed(names[1:]))
            waiting.append((node.branches[names[0]], before))
        else:
            order.extend(node)
            shared.extend([before] + [len(strings[node[0]])] * (len(node) - 1))
    return order, shared


def sort_strings(strings: list[bytes], shallow: int = SHALLOW_DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of `strings`, and the common prefix of each with the one before it.

    The first has -1 in place of a prefix.  Equal strings stand together.
    """
    n = len(strings)
    padded = np.frombuffer(b"".join(s[:shallow].ljust(shallow, b"\0") for s in strings), ">u8").reshape(n, shallow // 8)
    sizes = np.minimum([len(s) for s in strings], shallow)
    order = np.arange(n)
    group = np.zeros(n, np.int64)  # of the strings in `order`
    shared = np.full(n, -1)
    for k in range(shallow // 8 + 1):
        # The last round tells a string that ended from one that goes on with zero bytes.
        part = (padded[:, k] if 8 * k < shallow else sizes.astype(np.uint64))[order]
        open_ = np.flatnonzero(np.bincount(group, minlength=n)[group] > 1)
        if not len(open_):
            break
        ranked = open_[np.lexsort((part[open_], group[open_]))]
        order[open_], part[open_] = order[ranked], part[ranked]
        new = np.zeros(n, bool)
        new[open_[1:]] = (group[open_[1:]] == group[open_[:-1]]) & (part[open_[1:]] != part[open_[:-1]])
        group = group + np.cumsum(new)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for begin, end in zip(starts.tolist(), np.append(starts[1:], n).tolist(), strict=True):
        if end - begin > 1:
            inner, depths = _blind_trie(strings, order[begin:end].tolist(), 0)
            order[begin:end], shared[begin:end] = inner, depths
        if begin:
            shared[begin] = common_prefix(strings[order[begin - 1]], strings[order[begin]])
    return order, shared
