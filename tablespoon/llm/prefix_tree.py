"""Set similarity join on a prefix tree.

The sets of one side, in one global order of their elements, form a tree in which sets
with a common beginning share a path. Walking it once serves all sets of the other side
together: a node's overlaps are its parent's plus those of its own run of elements, so
shared beginnings are counted once. A subtree is left as soon as no set below it can
still reach the overlap it needs with any partner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_TABLE_CELLS = 1 << 25


def _common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs (left, right) with 100 * intersection >= percent * union.

    All sets are distinct integers, not empty. Long sets are met by fewer partners at a
    time, so the membership table stays within a fixed size.
    """
    step = max(1, _TABLE_CELLS // sum(len(s) for s in left))
    parts = []
    for start in range(0, len(right), step):
        pairs = _walk(left, right[start : start + step], percent)
        pairs[1] += start
        parts.append(pairs)
    return np.concatenate(parts, axis=1)


def _walk(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    elements, codes, uses = np.unique(np.concatenate(left), return_inverse=True, return_counts=True)
    # Frequent elements first: near-equal sets then share long beginnings.
    rank = np.empty(len(elements), dtype=np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(elements))
    ordered = [np.sort(s) for s in np.split(rank[codes], np.cumsum([len(s) for s in left])[:-1])]
    # Big-endian bytes of equal width sort like the sequences themselves.
    by_path = sorted(range(len(left)), key=lambda i: ordered[i].astype(">i8").tobytes())
    paths = [ordered[i] for i in by_path]
    shared = [_common_prefix(a, b) for a, b in zip(paths, paths[1:])]

    sizes = np.array([len(s) for s in right])
    holds = np.zeros((len(elements), len(right)), dtype=bool)
    for j, s in enumerate(right):
        at = np.searchsorted(elements, s)
        at[at == len(elements)] = 0
        holds[rank[at[elements[at] == s]], j] = True
    in_tree = holds.sum(axis=0)

    found: list[np.ndarray] = []
    # Each entry: sets first..last of the sorted paths, equal up to depth, with the overlaps so far.
    walk = [(0, len(paths), 0, np.zeros(len(right), dtype=np.int64))]
    while walk:
        first, last, depth, overlap = walk.pop()
        begin = first
        for at in range(first, last):
            # A child ends where the next path leaves it at this depth.
            if at + 1 < last and shared[at] > depth:
                continue
            child = slice(begin, at + 1)
            lengths = [len(p) for p in paths[child]]
            until = min([shared[i] for i in range(begin, at)], default=len(paths[begin]))
            until = max(until, depth)
            below = overlap + holds[paths[begin][depth:until]].sum(axis=0)
            ends = [i for i in range(begin, at + 1) if len(paths[i]) == until]
            for i in ends:
                match = (100 + percent) * below >= percent * (until + sizes)
                hits = np.flatnonzero(match)
                found.append(np.stack([np.full(len(hits), by_path[i]), hits]))
            # The best any set below can reach: all it has left, or all the partner has left.
            best = np.minimum(below + max(lengths) - until, in_tree)
            if at + 1 - begin > len(ends) and ((100 + percent) * best >= percent * (min(lengths) + sizes)).any():
                walk.append((begin + len(ends), at + 1, until, below))
            begin = at + 1
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links that connect what earlier links do not."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return kept


def prefix_tree_links(percent: int):
    """For ``applyInArrow``: link the sets of a pair of blocks.

    Rows have ``doc_id``, ``shingles`` and ``own``, ``row``, ``column``: the block of the
    set, and the pair of blocks that the group compares. Of the links, those that connect
    nothing new are left out, so the result never outgrows the group.
    """

    def run(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        ids = table["doc_id"].to_numpy()
        sets = [np.asarray(s) for s in table["shingles"].combine_chunks().to_numpy(zero_copy_only=False)]
        left = np.flatnonzero(own == table["row"][0].as_py())
        right = np.flatnonzero(own == table["column"][0].as_py())
        pairs = np.zeros((2, 0), dtype=np.int64)
        if len(left) and len(right):
            pairs = similar_pairs([sets[i] for i in left], [sets[i] for i in right], percent)
        a, b = ids[left[pairs[0]]], ids[right[pairs[1]]]
        kept = _spanning(a, b)
        return pa.table({"a": pa.array(a[kept], pa.int64()), "b": pa.array(b[kept], pa.int64())})

    return run
