"""Pairs of similar sets by a dual traversal of signature trees.

Every set has a bitmap with one bit for each of its tokens. A tree node holds
the OR of its sets' bitmaps and the range of their sizes, which bound how much
any set below it can share with any set below another node. Pairs of nodes that
cannot reach the wanted similarity are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 16
FAN_OUT = 4


@dataclass
class Node:
    """Members of a subtree with their joint bitmap, smallest and largest size, and most tokens beyond set bits."""

    members: np.ndarray
    bitmap: np.ndarray
    least: int
    most: int
    surplus: int
    children: list[Node]


def similar(shared: int, size: int, other: int, percent: int) -> bool:
    return 100 * shared >= percent * (size + other - shared)


class SignatureTree:
    """Sets as sorted arrays of 64-bit tokens, and a tree over their bitmaps."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        bit = np.concatenate(sets) & np.uint64(bits - 1)
        flags = np.zeros((len(sets), bits), bool)
        flags[owner, bit] = True
        self.bitmaps = np.packbits(flags, axis=1, bitorder="little").view(np.uint64)
        self.surplus = self.sizes - np.bitwise_count(self.bitmaps).sum(1, dtype=np.int64)
        # Similar sets have similar sizes and mostly the same smallest tokens, so they land in near leaves.
        order = np.lexsort(([s[0] for s in sets], (np.log(self.sizes) * 10).astype(int)))
        level = [self._leaf(order[i:i + LEAF]) for i in range(0, len(order), LEAF)]
        while len(level) > 1:
            level = [self._parent(level[i:i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
        self.root = level[0]

    def _leaf(self, members: np.ndarray) -> Node:
        return Node(members, np.bitwise_or.reduce(self.bitmaps[members]), int(self.sizes[members].min()),
                    int(self.sizes[members].max()), int(self.surplus[members].max()), [])

    @staticmethod
    def _parent(nodes: list[Node]) -> Node:
        return Node(np.concatenate([n.members for n in nodes]), np.bitwise_or.reduce([n.bitmap for n in nodes]),
                    min(n.least for n in nodes), max(n.most for n in nodes), max(n.surplus for n in nodes), nodes)


def link_similar(left: SignatureTree, right: SignatureTree, labels: np.ndarray, percent: int) -> None:
    """Join in ``labels`` the groups of any two sets whose Jaccard similarity is at least ``percent`` / 100.

    ``labels`` holds a group number per set, left sets first; ``right`` may be
    ``left`` itself. Sets already in one group are not compared again.
    """
    shift = 0 if right is left else len(left.sets)
    pairs = [(left.root, right.root)]
    while pairs:
        a, b = pairs.pop()
        if min(a.most, b.most) * 100 < percent * max(a.least, b.least):
            continue
        most_shared = int(np.bitwise_count(a.bitmap & b.bitmap).sum()) + min(a.surplus, b.surplus)
        if not similar(min(most_shared, a.most, b.most), a.least, b.least, percent):
            continue
        of_a, of_b = labels[a.members], labels[b.members + shift]
        if of_a.min() == of_a.max() == of_b.min() == of_b.max():
            continue
        if a.children or b.children:
            if a is b:
                pairs += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
            elif a.children and (len(a.members) >= len(b.members) or not b.children):
                pairs += [(x, b) for x in a.children]
            else:
                pairs += [(a, y) for y in b.children]
            continue
        both = left.bitmaps[a.members][:, None] & right.bitmaps[b.members]
        bound = np.bitwise_count(both).sum(2, dtype=np.int64) + np.minimum(left.surplus[a.members][:, None], right.surplus[b.members])
        total = left.sizes[a.members][:, None] + right.sizes[b.members]
        for i, j in np.argwhere((100 * bound >= percent * (total - bound)) & (of_a[:, None] != of_b)):
            x, y = int(a.members[i]), int(b.members[j])
            if labels[x] == labels[y + shift]:
                continue
            merged = np.concatenate([left.sets[x], right.sets[y]])
            merged.sort()
            if similar(int((merged[1:] == merged[:-1]).sum()), int(left.sizes[x]), int(right.sizes[y]), percent):
                old, new = sorted((labels[x], labels[y + shift]), reverse=True)
                labels[labels == old] = new
