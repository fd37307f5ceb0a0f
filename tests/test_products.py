"""Product sales, couriers and click conversions against reference SQL, and item sets and trees against brute force."""

from itertools import combinations

import pytest

from tests.helpers import assert_matches_sql
from tillroll.operators.hierarchy import ancestors
from tillroll.operators.itemsets import frequent_sets
from tillroll.plans import couriers, products, web_daily

CASES = [
    (products.priced_sales, products.PRICED_SALES_SQL),
    (products.category_rollup, products.CATEGORY_ROLLUP_SQL),
    (products.cross_sell, products.CROSS_SELL_SQL),
    (couriers.ratings, couriers.RATINGS_SQL),
    (couriers.scorecard, couriers.SCORECARD_SQL),
    (couriers.load_wait, couriers.LOAD_WAIT_SQL),
    (web_daily.click_conversions, web_daily.CLICK_CONVERSIONS_SQL),
    (web_daily.user_sessions, web_daily.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, tables, fn, sql):
    con = request.getfixturevalue("duck" if tables == "sf_dir" else "duck_odd")
    assert_matches_sql(fn(spark, request.getfixturevalue(tables)), con, sql, fn.__name__)


def test_item_sets_equal_brute_force(spark):
    baskets = {b: {(b * m) % 11 for m in range(1, 2 + b % 7)} for b in range(1, 90)}
    lines = [(b, i) for b, items in baskets.items() for i in items] * 2 + [(None, 1), (1, None)]
    got = frequent_sets(spark.createDataFrame(lines, "b int, i int"), "b", "i", 4, 5)
    want = {s: n for k in range(1, 5) for s in combinations(range(11), k) if (n := sum(set(s) <= items for items in baskets.values())) >= 5}
    assert {tuple(r["items"]): r.baskets for r in got.collect()} == want and max(map(len, want)) >= 3


def test_ancestors_of_deep_broken_and_circular_chains(spark):
    parents = {i: i - 1 for i in range(1, 30)} | {0: None, 50: 99, 51: 50, 60: 61, 61: 62, 62: 60, 63: 60, 70: 70}
    got = ancestors(spark.createDataFrame(list(parents.items()), "id int, parent int"), "id", "parent")
    want = set()
    for node in parents:
        up, steps, seen = node, 0, set()
        while up in parents and up not in seen:
            seen.add(up)
            want.add((node, up, steps))
            up, steps = parents[up], steps + 1
    assert {tuple(r) for r in got.collect()} == want
