"""Companion products against a plain count of pairs, also where an order is dealt into groups."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest

from omzet.operators.baskets import products_bought_together

from .fixture import build


@pytest.mark.parametrize("group_size", [3, 100])
def test_companions_equal_a_plain_count(spark, group_size):
    random = Random(6)
    baskets = {i: random.sample(range(60), random.choice([1, 2, 4, 9])) for i in range(120)}
    baskets |= {500: list(range(45)), 900: [1, 2, 3]}  # a large order, and one without a header
    lines = [(o, p, 1.0, 1, 0.0) for o, goods in baskets.items() for p in goods * random.choice([1, 2])]
    orders = [(o, None, None) for o in baskets if o != 900]
    tables = build(spark, products=[(p, f"goods {p % 7}", 1, 1.0) for p in range(50)], orders=orders, lines=lines)

    known = [{p for p in goods if p < 50} for o, goods in baskets.items() if o != 900]
    sold = Counter(p for goods in known for p in goods)
    pairs = Counter(pair for goods in known for pair in permutations(goods, 2))
    expected = set()
    for product in range(50):
        shares = [(-n / (sold[a] + sold[b] - n), b, n) for (a, b), n in pairs.items() if a == product]
        expected |= {(product, r + 1, b, f"goods {b % 7}", n, -s) for r, (s, b, n) in enumerate(sorted(shares)[:4])}
    found = products_bought_together(tables, 4, group_size).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
