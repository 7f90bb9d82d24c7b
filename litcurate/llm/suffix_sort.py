"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004) within a single task.

Multikey quicksort first sorts the suffixes by their leading bytes. Groups that remain tied have
long common prefixes, which a comparison sort would rescan repeatedly. A blind trie sorts each such
group using only the bytes at its branching points, with one full comparison per suffix.
"""

from collections.abc import Iterator

import numpy as np

from litcurate.llm.batches import lengths_to_offsets, concat_ranges

# Each sort key packs seven suffix bytes; the eighth byte stores how many of them are valid.
_KEY_BYTES = 7
SHALLOW_DEPTH = 2 * _KEY_BYTES


def _keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    valid_bytes = np.minimum(ends - starts, _KEY_BYTES).astype(np.uint64)
    padding_bits = np.uint64(8) * (np.uint64(_KEY_BYTES) - valid_bytes)
    prefixes = (
        words[starts].astype(np.uint64) >> np.uint64(8) >> padding_bits << padding_bits
    )
    return prefixes << np.uint64(8) | valid_bytes


def multikey_quicksort(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sort by the first `SHALLOW_DEPTH` bytes; return the order and each tie's `(start, size)`.

    Each pass does a three-way partition of all unsorted ranges at once, with one pivot per range.
    Elements equal to the pivot advance to the next key.
    """
    words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=1)
    rng = np.random.default_rng(0)
    order, ties = np.arange(len(starts)), []
    first = np.array([0])
    size = np.array([len(starts)])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < SHALLOW_DEPTH)).any():
        first = first[is_active]
        size = size[is_active]
        depth = depth[is_active]
        positions = concat_ranges(first, size)
        range_ids = np.repeat(np.arange(len(size)), size)
        suffix_ids = order[positions]
        keys = _keys(words, starts[suffix_ids] + depth[range_ids], ends[suffix_ids])
        pivots = keys[lengths_to_offsets(size)[:-1] + rng.integers(size)]
        partition_ids = (
            3 * range_ids + (keys >= pivots[range_ids]) + (keys > pivots[range_ids])
        )
        order[positions] = suffix_ids[np.argsort(partition_ids, kind="stable")]

        size = np.bincount(partition_ids, minlength=3 * len(size)).reshape(-1, 3)
        first = (first[:, None] + size.cumsum(axis=1) - size).ravel()
        size = size.ravel()
        is_exhausted = (pivots & np.uint64(0xFF)) < _KEY_BYTES
        next_depth = np.where(is_exhausted, SHALLOW_DEPTH, depth + _KEY_BYTES)
        depth = np.column_stack([depth, next_depth, depth]).ravel()
        is_tie = (size > 1) & (depth == SHALLOW_DEPTH)
        ties += zip(first[is_tie].tolist(), size[is_tie].tolist())
    return order, ties


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> Iterator[tuple[int, int]]:
    """Yield `(index, lcp)` in sorted order, where `lcp` is the LCP length with the previous string.

    An internal node holds a depth and its children, keyed by the byte at that depth; a leaf lists
    the indexes of equal strings. Insertion follows only those bytes down to a leaf, compares the
    new string with that leaf's string, and attaches it at the first mismatch.
    """
    root = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[b""]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        lcp = common_prefix_length(leaf_string, string)
        parent, edge = root, b""
        while type(node := parent.get(edge)) is tuple and node[0] <= lcp:
            parent, edge = node[1], string[node[0] : node[0] + 1]
        branches = {leaf_string[lcp : lcp + 1]: node, string[lcp : lcp + 1]: [index]}
        parent[edge] = [index] if node is None else (lcp, branches)

    stack = [(root[b""], 0)]
    while stack:
        node, lcp = stack.pop()
        if type(node) is tuple:
            depth, children = node
            *other_edges, min_edge = sorted(children, reverse=True)
            stack += [
                *((children[edge], depth) for edge in other_edges),
                (children[min_edge], lcp),
            ]
        else:
            for index in node:
                yield index, lcp
                lcp = len(strings[index])


def sort_suffixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the strings `data[start:end]`.

    LCP values below `SHALLOW_DEPTH` may be reported as 0.
    """
    shallow_order, ties = multikey_quicksort(data, starts, ends)
    order = shallow_order.tolist()
    lcp = [0] * len(starts)
    slices = list(map(slice, starts.tolist(), ends.tolist()))
    for first, size in ties:
        group = order[first : first + size]
        deep_order = blind_trie_order([data[slices[suffix_id]] for suffix_id in group])
        for position, (index, length) in enumerate(deep_order, first):
            order[position], lcp[position] = group[index], length
    return np.array(order, np.int64), np.array(lcp, np.int64)


def find_lcp_intervals(lcp: np.ndarray, min_depth: int) -> np.ndarray:
    """Return a `(start, size, depth)` row for each LCP interval with `depth >= min_depth`.

    An interval is a run of the suffix array whose common prefix is exactly `depth` bytes long. It
    corresponds to an internal node of the suffix tree.
    """
    intervals, stack = [], [(0, 0)]
    for position, depth in enumerate([*np.where(lcp >= min_depth, lcp, 0).tolist(), 0]):
        first = position - 1
        while stack[-1][1] > depth:
            first, interval_depth = stack.pop()
            intervals.append((first, position - first, interval_depth))
        if stack[-1][1] < depth:
            stack.append((first, depth))
    return np.array(intervals, np.int64).reshape(-1, 3)
