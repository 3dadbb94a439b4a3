"""Texts of a large group are looked up among each other without meeting them all."""

import numpy as np

from shelfline.llm.jaccard_join import ROW, SET_BYTES, _hub_pairs, _pairs_at_hubs, _spokes
from shelfline.llm.repeats import packed
from shelfline.session import shared_dir


def test_far_copies_meet_few_others(spark):
    """Made-up sets: copies that lack up to a third of their hub, and some copies of those."""
    rng = np.random.default_rng(5)

    def copy(of, lost):
        new = rng.integers(0, 1 << 48, int(lost * len(of)), np.uint64)
        return np.unique(np.concatenate([of[rng.random(len(of)) >= lost], new]))

    sets = [np.unique(rng.integers(0, 1 << 48, 150, np.uint64))]
    sets += [copy(sets[0], rng.uniform(0.02, 0.3)) for _ in range(240)]
    sets += [copy(sets[i], 0.05) for i in range(1, 31)]
    stored = spark.createDataFrame([(i, packed(s, SET_BYTES)) for i, s in enumerate(sets)], f"{ROW} long, shingles binary")
    spokes = _spokes(spark.createDataFrame([(i, 0) for i in range(1, len(sets))], "a long, b long"), stored, 75).cache()
    near = {r.a for r in spokes.where("linked").collect()}
    found = {tuple(sorted(r)) for r in _pairs_at_hubs(spokes, 75).collect()}

    def linked(one, other):
        common = len(np.intersect1d(one, other))
        return 100 * common >= 75 * (len(one) + len(other) - common)

    wanted = {(i, j) for j in range(1, len(sets)) for i in range(1, j)
              if not (i in near and j in near) and linked(sets[i], sets[j])}
    assert wanted and wanted <= found
    assert len(found) < 4 * len(sets)


def test_a_hub_with_a_hub_passes_its_texts_on(spark):
    shared_dir(spark)
    # Shingle 10 joins text 2 to the more usual 1, shingles 20 and 21 join 3 to 2.
    rows = [(10, 1, 9.0), (10, 2, 5.0), (20, 2, 5.0), (20, 3, 1.0), (21, 2, 5.0), (21, 3, 1.0)]
    live = spark.createDataFrame([(k, r, u, 50, 1) for k, r, u in rows], f"key long, {ROW} long, usual double, n_shingles long, least int")
    assert {tuple(r) for r in _hub_pairs(live, 75).collect()} == {(2, 1), (3, 1)}
