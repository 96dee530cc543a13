"""Pairs found between two signature trees, against all pairs."""

import numpy as np

from wattline.llm.signature_tree import SignatureTree, link_similar, similar


def test_trees_of_unequal_depth_link_the_same_sets_as_all_pairs():
    rng = np.random.default_rng(4)
    left = [np.unique(rng.integers(0, 1 << 63, 40, dtype=np.uint64)) for _ in range(67)]
    # Each left set has a near-copy on the right, among sets like no other.
    right = [np.unique(np.r_[s[:-1], rng.integers(0, 1 << 63, 1, dtype=np.uint64)]) for s in left]
    right += [np.unique(rng.integers(0, 1 << 63, 40, dtype=np.uint64)) for _ in range(13)]
    for first, second in ((left, right), (right, left)):
        expected = np.arange(len(first) + len(second))
        for i, x in enumerate(first):
            for j, y in enumerate(second):
                if similar(len(np.intersect1d(x, y)), len(x), len(y), 90):
                    expected[len(first) + j] = i
        labels = np.arange(len(first) + len(second))
        link_similar(SignatureTree(first, 512), SignatureTree(second, 512), labels, 90)
        assert labels.tolist() == expected.tolist()
