"""A double-array trie over word numbers, built and searched with NumPy.

A state is a place in two arrays.  From state ``s``, word ``w`` leads to the
place ``base[s] + w`` if ``check`` there names ``s``; all positions of a text
take such a step at once.
"""

from __future__ import annotations

import io

import numpy as np

_FEW = 32


class PhraseTrie:
    """Maps phrases of one length (rows of positive word numbers) to positive values."""

    def __init__(self, base: np.ndarray, check: np.ndarray, value: np.ndarray, depth: int):
        self.base, self.check, self.value, self.depth = base, check, value, depth

    @classmethod
    def build(cls, phrases: np.ndarray, values: np.ndarray) -> PhraseTrie:
        order = np.lexsort(phrases.T[::-1])
        phrases, values = phrases[order].astype(np.int64), values[order]
        count, depth = phrases.shape
        # Node 0 is the root; the others are the different beginnings, length by length.
        node, made, parents, labels = np.zeros(count, np.int64), 1, [], []
        for level in range(depth):
            new = np.ones(count, bool)
            new[1:] = (node[1:] != node[:-1]) | (phrases[1:, level] != phrases[:-1, level])
            parents.append(node[new])
            labels.append(phrases[new, level])
            node = made + np.cumsum(new) - 1
            made += int(new.sum())
        parent, label = np.concatenate(parents), np.concatenate(labels)
        base, size = _placed(parent, label, made)
        slot = np.concatenate([[0], base[parent] + label])
        trie = cls(np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32), depth)
        trie.base[slot] = base
        trie.check[slot[1:]] = slot[parent]
        trie.value[slot[node]] = values
        return trie

    def search(self, words: np.ndarray) -> np.ndarray:
        """The value of the phrase that begins at each place, 0 where none does."""
        found = np.zeros(len(words), np.int32)
        at = np.flatnonzero(words[: max(0, len(words) - self.depth + 1)])
        state = np.zeros(len(at), np.int64)
        for level in range(self.depth):
            following = self.base[state] + words[at + level].astype(np.int64)
            known = following < len(self.check)
            known[known] = self.check[following[known]] == state[known]
            at, state = at[known], following[known]
        found[at] = self.value[state]
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, base=self.base, check=self.check, value=self.value, depth=self.depth)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PhraseTrie:
        held = np.load(io.BytesIO(data))
        return cls(held["base"], held["check"], held["value"], int(held["depth"]))


def _placed(parent: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node such that no two children share a place, and the size of the arrays.

    Nodes with many children try a few random bases and else go behind all
    others.  The rest try together, and those that meet nothing stay.
    """
    random = np.random.default_rng(len(label))
    widest = int(label.max(initial=0)) + 1
    used = np.zeros(3 * len(label) + 2 * widest + 1, bool)
    used[0] = True
    base = np.zeros(nodes, np.int64)
    order = np.argsort(parent, kind="stable")
    children = np.bincount(parent, minlength=nodes)
    ends = np.cumsum(children)
    for node in sorted(np.flatnonzero(children > _FEW), key=lambda n: -children[n]):
        own = label[order[ends[node] - children[node] : ends[node]]]
        for start in random.integers(0, len(used) - widest, 30):
            if not used[start + own].any():
                break
        else:
            start = len(used)
            used = np.concatenate([used, np.zeros(widest, bool)])
        used[start + own] = True
        base[node] = start
    todo = np.flatnonzero(children[parent] <= _FEW)
    while len(todo):
        if used.mean() > 0.6:
            used = np.concatenate([used, np.zeros(len(used), bool)])
        trial = random.integers(0, len(used) - widest, nodes)
        place = trial[parent[todo]] + label[todo]
        taken = np.ones(len(todo), bool)
        taken[np.unique(place, return_index=True)[1]] = False
        bad = np.zeros(nodes, bool)
        bad[parent[todo[taken | used[place]]]] = True
        stays = ~bad[parent[todo]]
        used[place[stays]] = True
        base[parent[todo[stays]]] = trial[parent[todo[stays]]]
        todo = todo[~stays]
    return base, len(used)
