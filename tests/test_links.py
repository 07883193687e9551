"""Connected components, households and product pairs against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tillroll.operators.components import connected_components
from tillroll.plans.baskets import product_pairs
from tillroll.plans.households import households
from tillroll.session import fresh_folder
from tillroll.sources.store import TableStore


def smallest_reachable(nodes, links) -> dict:
    """The smallest node connected with each, by relabelling until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if (root[a], root[b]) != (least, least):
                root[a] = root[b] = least
                changed = True
    return root


def _store(spark) -> TableStore:
    return TableStore(spark, fresh_folder(spark, "test-links"))


def _random_links():
    random = np.random.default_rng(3)
    return [tuple(map(int, p)) for p in random.integers(0, 200, (110, 2))]


@pytest.mark.parametrize("links", [
    [],
    [(5, 5), (7, None)],
    [(i, i + 1) for i in range(60)],
    [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)],
    [(0, i) for i in range(1, 40)] + [(i, 99) for i in range(30, 50)],
    _random_links(),
], ids=["none", "itself", "chain", "shuffled chain", "hubs", "random"])
def test_components_have_their_smallest_node(spark, links):
    got = {r["high"]: r["low"] for r in connected_components(_store(spark), spark.createDataFrame(links, "high long, low long")).collect()}
    real = [(a, b) for a, b in links if a is not None and b is not None]
    wanted = smallest_reachable({n for link in real for n in link}, real)
    assert got == {n: r for n, r in wanted.items() if n != r}


def test_households_follow_shared_details(spark):
    # Made-up accounts.
    rows = [(9, "a@x", "1", "Roe"), (4, "a@x", "2", "Poe"), (6, "b@x", "2", "POE"), (7, "c@x", "2", "Doe"),
            (1, "", "", "Roe"), (2, "", "", "Roe"), (3, None, None, "Roe"), (5, "d@x", "3", None), (8, "e@x", "3", None)]
    got = households(_store(spark), spark.createDataFrame(rows, "customer_id long, email string, phone string, last_name string"))
    assert {tuple(r) for r in got.collect()} == {(9, 4, 3), (4, 4, 3), (6, 4, 3), (7, 7, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (5, 5, 1), (8, 8, 1)}


def test_every_pair_of_products_counts_once_an_order(spark):
    random = np.random.default_rng(4)
    orders = {o: {int(p) for p in random.integers(0, 12, random.integers(1, 9))} for o in range(50)}
    orders[50] = set(range(40))
    baskets = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id long, product_id long")
    each = Counter(p for ps in orders.values() for p in ps)
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    got = {(r["product_a"], r["product_b"]): r for r in product_pairs(baskets).collect()}
    assert got.keys() == together.keys()
    for (a, b), r in got.items():
        assert (r["orders_together"], r["orders_a"], r["orders_b"]) == (together[a, b], each[a], each[b])
        assert r["lift"] == pytest.approx(together[a, b] * len(orders) / (each[a] * each[b]))
