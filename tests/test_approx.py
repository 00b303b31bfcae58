"""Approximate and sampled reports against exact computations on the same rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from routehouse.functions.text import squash
from routehouse.plans import approx, reports
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, order_documents, valid


def test_daily_distinct_counts_within_three_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.day: (r.customers_est, r.addresses_est) for r in approx.approx_daily_customers(spark, folder).collect()}
    orders = valid(order_documents(read_raw(spark, folder, "order_docs")))
    customers = {r[0]: r[1] for r in orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy(F.to_date("order_date")).agg(F.count_distinct("user_id")).collect()}
    recs = valid(delivery_records(read_raw(spark, folder, "delivery_feed")))
    addresses = {r[0]: r[1] for r in recs.where(F.col("address").isNotNull())
                 .groupBy(F.to_date("delivery_ts")).agg(F.count_distinct("address")).collect()}
    assert set(got) == set(customers) | set(addresses)
    for day, (c_est, a_est) in got.items():
        for est, exact in ((c_est, customers.get(day, 0)), (a_est, addresses.get(day, 0))):
            assert abs(est - exact) <= 0.03 * exact


def test_quantiles_within_rank_error(spark, small):
    got = approx.approx_order_value_quantiles(spark, small).collect()
    fact = reports.delivery_fact(spark, small)
    by_month = {}
    for r in fact.select(F.year("delivery_ts"), F.month("delivery_ts"), F.col("sum").cast("double")).collect():
        by_month.setdefault((r[0], r[1]), []).append(r[2])
    assert {(r.year, r.month) for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[(r.year, r.month)])
        n = len(values)
        assert r.deliveries == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in values if x <= v)
            assert v in values and abs(rank - q * n) <= max(0.01 * n, 1)


def test_heavy_addresses_respect_both_thresholds(spark, small):
    got = {r.address: r.rows_est for r in approx.approx_heavy_addresses(spark, small).collect()}
    recs = valid(delivery_records(read_raw(spark, small, "delivery_feed"))).where(F.col("address").isNotNull())
    exact = Counter(r[0] for r in recs.select(squash(F.col("address"))).collect())
    n = sum(exact.values())
    for address, count in exact.items():
        if count >= 0.002 * n:
            assert address in got
        if count < 0.001 * n:
            assert address not in got
    for address, est in got.items():
        assert abs(est - exact[address]) <= 0.0005 * n


def test_audit_sample_is_reproducible_and_sized(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = sorted(tuple(r) for r in reports.sampled_delivery_audit(spark, folder).collect())
    again = sorted(tuple(r) for r in reports.sampled_delivery_audit(spark, folder).collect())
    assert first == again
    fact = {r.delivery_id: r for r in reports.delivery_fact(spark, folder).collect()}
    n = len(fact)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    for row in first:
        f = fact[row[0]]
        assert row == (f.delivery_id, f.delivery_ts, f.courier_id, f.rate, f.sum, f.tip_sum)
