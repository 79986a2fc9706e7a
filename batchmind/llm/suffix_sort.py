"""Deep-shallow sorting of byte strings that share long prefixes."""

from __future__ import annotations

import numpy as np

#: Bytes that one comparison of the shallow sort takes, and the depth at which tries take over.
CHARACTER, SHALLOW = 8, 16


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def blind_trie_order(strings: list[bytes], ids: list[int]) -> list[int]:
    """``ids`` in the order of their strings.

    Inner nodes hold only a depth and a branch for each byte there (-1: the
    string has ended). A new string follows the branches without comparing,
    then meets one full string, whose common prefix with it tells where it
    belongs.
    """
    root: list | tuple = ([ids[0]],)  # a leaf: equal strings
    for i in ids[1:]:
        new = strings[i]
        node = root
        while len(node) == 2:
            depth, branches = node
            node = branches.get(new[depth] if depth < len(new) else -1) or next(iter(branches.values()))
        other = strings[node[0][0]]
        shared = _common(new, other)
        if shared == len(new) == len(other):
            node[0].append(i)
            continue
        above, node = None, root
        while len(node) == 2 and node[0] < shared:
            above, node = node, node[1][new[node[0]]]
        branch = new[shared] if shared < len(new) else -1
        if len(node) == 2 and node[0] == shared:
            node[1][branch] = ([i],)
            continue
        split = (shared, {other[shared] if shared < len(other) else -1: node, branch: ([i],)})
        if above is None:
            root = split
        else:
            above[1][new[above[0]]] = split
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if len(node) == 1:
            order += node[0]
        else:
            todo += [node[1][c] for c in sorted(node[1], reverse=True)]
    return order


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """The numbers of the strings in sorted order.

    Multikey quicksort splits them by their first bytes, one wide character at a
    time. What still agrees at the depth SHALLOW shares a long prefix, and blind
    tries order it without comparing that prefix again and again.
    """
    keys = [[int.from_bytes(s[d:d + CHARACTER].ljust(CHARACTER, b"\0")) for s in strings]
            for d in range(0, SHALLOW, CHARACTER)]
    order: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        ids, level = todo.pop()
        if len(ids) < 2:
            order += ids
        elif level == len(keys):
            order += blind_trie_order(strings, ids)
        else:
            key = keys[level]
            pivot = key[ids[len(ids) // 2]]
            todo += [([i for i in ids if key[i] > pivot], level), ([i for i in ids if key[i] == pivot], level + 1),
                     ([i for i in ids if key[i] < pivot], level)]
    return order


def common_prefixes(strings: list[bytes], order: list[int], width: int) -> np.ndarray:
    """For each place in ``order`` the length of the prefix shared with the string before; 0 for the first."""
    table = np.frombuffer(b"".join(strings[i].ljust(width, b"\0") for i in order), "uint8").reshape(-1, width)
    length = np.array([len(strings[i]) for i in order])
    differs = np.ones((len(order), width + 1), bool)
    differs[1:, :width] = table[1:] != table[:-1]
    return np.minimum(differs.argmax(1), np.r_[0, np.minimum(length[1:], length[:-1])])
