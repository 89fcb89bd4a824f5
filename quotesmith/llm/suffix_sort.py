"""Sort strings with long common prefixes: shallow by fixed-size keys, deep by blind tries."""

from __future__ import annotations

import numpy as np

#: Bytes that the first phase compares, eight at a time.
SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def blind_order(strings: list[bytes], members: list[int]) -> list[int]:
    """``members`` in the order of their strings.

    A blind trie keeps only the places where strings part.  A new string follows the branches by single bytes
    to some leaf, is compared with that one string, and enters where the two part.
    """
    root = [members[0]]  # a leaf is a list of equal strings' numbers, a branch a pair (depth, children by byte)
    for number in members[1:]:
        string = strings[number]
        node = root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth] if depth < len(string) else -1) or next(iter(children.values()))
        other = strings[node[0]]
        shared = common_prefix(string, other)
        if shared == len(string) == len(other):
            node.append(number)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above = (node[1], string[node[0]])
            node = node[1][above[1]]
        mine = string[shared] if shared < len(string) else -1
        if isinstance(node, tuple) and node[0] == shared:
            node[1][mine] = [number]
            continue
        branch = (shared, {mine: [number], other[shared] if shared < len(other) else -1: node})
        if above:
            above[0][above[1]] = branch
        else:
            root = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def sorted_strings(strings: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): strings sorted within their groups, and the prefix each shares with the one before it.

    ``shared`` is -1 where a group begins.
    """
    order = np.argsort(groups, kind="stable")
    runs = np.concatenate([[True], groups[order][1:] != groups[order][:-1]])
    opens = runs.copy()
    for depth in range(0, SHALLOW, 8):  # multikey sort: equal so far, then by the next eight bytes
        keys = np.array([int.from_bytes(strings[n][depth:depth + 8].ljust(8, b"\0"), "big") for n in order.tolist()], np.uint64)
        inner = np.lexsort((keys, np.cumsum(opens)))
        order, keys = order[inner], keys[inner]
        opens = opens | np.concatenate([[True], keys[1:] != keys[:-1]])
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(order))
    for first, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        order[first:end] = blind_order(strings, order[first:end].tolist())
    listed = [strings[n] for n in order.tolist()]
    shared = np.array([-1, *map(common_prefix, listed[1:], listed[:-1])][:len(listed)], np.int64)
    shared[runs] = -1
    return order, shared
