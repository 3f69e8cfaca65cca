"""Pairs of items in the same sets, against forming all of them."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from repopulse.operators.pairs import pairs_together


@pytest.mark.parametrize("least, small_set", [(2, 3), (2, 1000), (3, 4), (2, 1)])
def test_pairs_are_counted_exactly_whatever_counts_as_large(spark, least, small_set):
    rng = random.Random(least * small_set)
    sets = {f"s{k}": ("x" if k % 3 else "y", rng.sample(range(20), rng.choice((0, 1, 2, 5, 12)))) for k in range(40)}
    rows = [(scope, name, f"f{i}") for name, (scope, items) in sets.items() for i in items]
    alone = Counter((scope, item) for scope, _, item in rows)
    together = Counter((scope, *pair) for scope, items in sets.values() for pair in combinations(sorted(f"f{i}" for i in items), 2))
    want = {(s, a, b, n, alone[s, a], alone[s, b]) for (s, a, b), n in together.items() if n >= least}
    got = pairs_together(spark.createDataFrame(rows, "scope string, set_id string, item string"), least, small_set).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_a_large_set_gives_no_pairs_of_its_own(spark):
    # One set of 3,000 items, each of which is in one more set: 4.5 million pairs, none of them twice but one.
    rows = [("x", "all", f"f{k}") for k in range(3000)] + [("x", f"s{max(k, 1)}", f"f{k}") for k in range(3000)]
    got = pairs_together(spark.createDataFrame(rows, "scope string, set_id string, item string")).collect()
    assert [tuple(r) for r in got] == [("x", "f0", "f1", 2, 2, 2)]


def test_items_of_many_large_sets_cost_no_more_for_each_set(spark):
    # 1,500 sets of 100 out of 200 items: each item is in about 750 large sets, each pair in about 370.
    rng = random.Random(7)
    sets = [rng.sample(range(200), 100) for _ in range(1500)]
    holds = np.zeros((len(sets), 200), dtype=int)
    for row, items in zip(holds, sets):
        row[items] = 1
    both = holds.T @ holds
    rows = [("x", f"set {k}", f"f{i:03}") for k, items in enumerate(sets) for i in items]
    got = pairs_together(spark.createDataFrame(rows, "scope string, set_id string, item string")).collect()
    want = {("x", f"f{i:03}", f"f{j:03}", both[i, j], both[i, i], both[j, j]) for i, j in combinations(range(200), 2)}
    assert len(got) == len(want) and set(map(tuple, got)) == want
