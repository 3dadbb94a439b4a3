"""Linked sets of one hub are found by how they differ from it."""

import numpy as np
import pytest

from shelfline.llm.jaccard_join import difference_prefix


@pytest.mark.parametrize("percent", [60, 75, 90])
@pytest.mark.parametrize("size", [8, 60, 146])
def test_linked_sets_share_enough_differences(percent, size):
    rng = np.random.default_rng(size)
    hub = np.unique(rng.integers(0, 1 << 48, size, np.uint64))
    sets = [hub]
    for _ in range(150):
        # Copies of copies: many are linked to one another but not to the hub.
        copied = sets[rng.integers(len(sets))]
        kept = copied[rng.random(len(copied)) > rng.choice([0.02, 0.1, 0.2])]
        new = rng.integers(0, 1 << 48, rng.integers(0, size // 6 + 2), np.uint64)
        sets.append(np.unique(np.concatenate([kept, new])))
    found = [difference_prefix(hub, one, percent) for one in sets[1:]]
    told = 0
    for i, (linked, least, keys) in enumerate(found):
        for j, (other_linked, other_least, other_keys) in enumerate(found[:i]):
            common = len(np.intersect1d(sets[i + 1], sets[j + 1]))
            union = len(sets[i + 1]) + len(sets[j + 1]) - common
            if 100 * common >= percent * union and not (linked and other_linked):
                told += 1
                assert len(np.intersect1d(keys, other_keys)) >= min(least, other_least) >= 1
    assert told
