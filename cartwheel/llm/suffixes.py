"""Group equal byte strings by deep-shallow suffix sorting."""

from __future__ import annotations

import numpy as np

#: 8-byte words that multikey quicksort looks at before the blind tries take over.
SHALLOW_WORDS = 3


def _shallow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort: an order of the rows, and the starts of equal rows in it.

    All open groups are split at once, each at the word of its middle row into
    smaller, equal and larger; equal parts move on to the next word.
    """
    n, depth = words.shape
    order = np.arange(n)
    starts, at = np.array([0]), np.zeros(1, dtype=np.int64)
    done: list[np.ndarray] = []
    ends = np.array([n])
    while len(starts):
        finished = (at == depth) | (ends - starts < 2)
        done.append(starts[finished])
        starts, ends, at = starts[~finished], ends[~finished], at[~finished]
        if not len(starts):
            break
        sizes = ends - starts
        group = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        rows = order[place]
        word = words[rows, at[group]]
        pivot = words[order[starts + sizes // 2], at][group]
        part = (group * 3 + 1 + (word > pivot)) - (word < pivot)
        order[place] = rows[np.argsort(part, kind="stable")]
        counts = np.bincount(part, minlength=3 * len(starts))
        first = np.repeat(starts, 3) + (np.cumsum(counts) - counts) - np.repeat(np.cumsum(sizes) - sizes, 3)
        filled = counts > 0
        deeper = np.tile([0, 1, 0], len(starts))
        starts, ends, at = first[filled], (first + counts)[filled], (np.repeat(at, 3) + deeper)[filled]
    return order, np.sort(np.concatenate(done))


class _BlindTrie:
    """Orders strings by the bytes at which they branch; the rest is compared once, at the leaf."""

    def __init__(self, text: bytes, name: int):
        self.root: list = [text, name]  # a leaf; inner nodes are [depth, {byte: node}, any leaf below]

    def insert(self, text: bytes, name: int) -> int:
        """Add a string and return the name of the first equal one."""
        node = self.root
        while len(node) == 3:
            node = node[1].get(text[node[0]], node[2])
        found = node[0]
        if found == text:
            return node[1]
        differs = int(np.argmax(np.frombuffer(found, np.uint8) != np.frombuffer(text, np.uint8)))
        parent, node = None, self.root
        while len(node) == 3 and node[0] < differs:
            parent, node = node, node[1][text[node[0]]]
        leaf = [text, name]
        if len(node) == 3 and node[0] == differs:
            node[1][text[differs]] = leaf
            return name
        inner = [differs, {found[differs]: node, text[differs]: leaf}, leaf]
        if parent is None:
            self.root = inner
        else:
            parent[1][text[parent[0]]] = inner
        return name


def first_equal(strings: np.ndarray) -> np.ndarray:
    """For each row of a byte matrix, the number of the first row that equals it."""
    n, size = strings.shape
    first = np.arange(n)
    if n < 2:
        return first
    wide = np.zeros((n, 8 * SHALLOW_WORDS), dtype=np.uint8)
    wide[:, : min(size, wide.shape[1])] = strings[:, : wide.shape[1]]
    order, starts = _shallow(wide.view(">u8").astype(np.uint64))
    # Most groups turn out to be equal throughout: one comparison of neighbours shows it.
    ends = np.r_[starts[1:], n]
    group = np.repeat(np.arange(len(starts)), ends - starts)
    inner = np.flatnonzero(group[1:] == group[:-1]) + 1
    tail = np.ascontiguousarray(strings[:, wide.shape[1] :])
    differs = inner[(tail[order[inner]] != tail[order[inner - 1]]).any(axis=1)]
    first[order] = np.minimum.reduceat(order, starts)[group]
    for k in np.unique(group[differs]).tolist():
        rows = np.sort(order[starts[k] : ends[k]])
        texts = [r.tobytes() for r in tail[rows]]
        trie = _BlindTrie(texts[0], int(rows[0]))
        first[rows] = [rows[0], *(trie.insert(t, name) for t, name in zip(texts[1:], rows[1:].tolist(), strict=True))]
    return first
