"""Suggested restaurants: complete, untried, and better than chance where customers follow a pattern."""

import random
from datetime import datetime, timedelta

from routehouse.plans import recommendations
from routehouse.plans.recommendations import recommend

SCHEMA = "user_id string, restaurant_id string, first_order timestamp_ntz"


def test_every_customer_gets_what_is_left(spark):
    rng, start, rows = random.Random(5), datetime(2023, 1, 1), []
    for u in range(60):
        for k, r in enumerate(rng.sample(range(9), rng.randrange(1, 10))):
            rows.append((f"u{u}", f"r{r}", start + timedelta(days=rng.randrange(3) + k)))
    found = {}
    for r in recommend(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.user_id, []).append((r["rank"], r.restaurant_id, r.score))
    everything = {r for _, r, _ in rows}
    for user in {u for u, _, _ in rows}:
        tried, got = {r for u, r, _ in rows if u == user}, sorted(found.get(user, []))
        assert [k for k, _, _ in got] == list(range(1, 1 + min(5, len(everything - tried))))
        assert len({r for _, r, _ in got} - tried) == len(got)
        assert all(a[2] >= b[2] for a, b in zip(got, got[1:]))


def test_moves_outweigh_popularity(spark):
    # Whoever knows r0 tries r1 next, although r2 to r8 are more popular.
    day = datetime(2023, 1, 1)
    rows = [(f"a{k}", r, day + timedelta(days=d)) for k in range(100) for d, r in enumerate(("r0", "r1"))]
    rows += [(f"b{k}", f"r{2 + k % 7}", day) for k in range(2000)] + [("new", "r0", day)]
    best = {r["rank"]: r.restaurant_id for r in recommend(spark.createDataFrame(rows, SCHEMA)).where("user_id = 'new'").collect()}
    assert best == {1: "r1", 2: "r2", 3: "r3", 4: "r4", 5: "r5"}


def test_no_orders(spark):
    assert recommend(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quality_counts_each_customer_of_two_restaurants_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r.method: r for r in recommendations.restaurant_recommendation_quality(spark, folder).collect()}
    several = recommendations.restaurants_tried(spark, folder).groupBy("user_id").count().where("count > 1").count()
    assert {r.customers for r in rows.values()} == {several}
    assert rows["moves"].found_share > rows["chance"].found_share
