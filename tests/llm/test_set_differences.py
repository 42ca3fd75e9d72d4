"""Families of edited copies around the threshold, made up at random, against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from taxilens.llm.set_differences import certain_links_and_pairs


def groups(nodes, links):
    name = {n: n for n in nodes}
    for a, b in links:
        old, new = name[a], name[b]
        name = {n: new if g == old else g for n, g in name.items()}
    return {frozenset(n for n in nodes if name[n] == g) for g in name.values()}


@pytest.mark.parametrize("seed, most_edits", [(1, 0.12), (2, 0.3)])
def test_links_and_pairs_connect_what_all_pairs_connect(spark, seed, most_edits):
    draw = random.Random(seed)
    sets = {}
    for family in range(4):
        base = [draw.getrandbits(60) for _ in range(draw.choice([8, 60, 200]))]
        pool = [draw.getrandbits(60) for _ in base]  # edits that several copies may have in common
        for _ in range(draw.choice([2, 40])):
            edits = draw.uniform(0, most_edits)
            own = {draw.choice([new, draw.getrandbits(60), old]) if draw.random() < edits else old for old, new in zip(base, pool, strict=True)}
            sets[len(sets) + 1, family] = own | set(pool[:draw.choice([0, len(pool) // 5])])
    linked = {(a[0], b[0]) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    open_sets = spark.createDataFrame([(n, n, sorted(s)) for (n, _), s in sets.items()], "class long, root long, shingles array<long>")
    shared = spark.createDataFrame([(family, n) for n, family in sets], "signature long, class long")
    certain, pairs = ({tuple(r) for r in rows.collect()} for rows in certain_links_and_pairs(open_sets, shared, 75))
    nodes = [n for n, _ in sets]
    assert certain <= linked
    assert groups(nodes, certain | (pairs & linked)) == groups(nodes, linked)
