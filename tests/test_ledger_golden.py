"""The courier ledger on hand-worked deliveries, in both modes."""

from datetime import datetime
from decimal import Decimal as D

from routehouse.operators.history import close_versions
from routehouse.plans.ledger import july_reference_ledger, monthly_ledger, price_deliveries, tariff

OPEN = datetime(2999, 1, 1)


def versions(spark):
    # Couriers, names and deliveries in this file are made up for the test.
    rows = [("c1", "Ann", datetime(2022, 6, 25)), ("c2", "Bo", datetime(2022, 6, 25)),
            ("c2", "Bob", datetime(2022, 8, 1)), ("c3", "O'Neil", datetime(2022, 6, 25))]
    df = spark.createDataFrame(rows, "courier_id string, courier_name string, startdate timestamp_ntz")
    return close_versions(df, "courier_id")


def deliveries(spark):
    rows = [
        ("d1", "c1", datetime(2022, 6, 25), datetime(2022, 7, 1, 10), 3, D("1000.00"), D("0.00")),
        ("d2", "c1", datetime(2022, 6, 25), datetime(2022, 7, 2, 10), 4, D("3000.00"), D("100.00")),
        ("d3", "c1", datetime(2022, 6, 25), datetime(2022, 7, 31, 23, 59, 59, 999999), 5, D("2500.05"), D("10.10")),
        ("d4", "c1", datetime(2022, 6, 25), datetime(2023, 7, 5, 10), 5, D("1000.00"), D("20.00")),
        ("d5", "c2", datetime(2022, 6, 25), datetime(2022, 7, 10, 10), 3, D("2000.00"), D("50.00")),
        ("d6", "c2", datetime(2022, 8, 1), datetime(2022, 8, 1), 4, D("1000.02"), D("0.00")),
    ]
    schema = ("delivery_id string, courier_id string, courier_version_start timestamp_ntz, "
              "delivery_ts timestamp_ntz, rate int, sum decimal(14,2), tip_sum decimal(14,2)")
    return price_deliveries(spark.createDataFrame(rows, schema), tariff(spark))


def as_tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_payouts_by_band(spark):
    got = {r.delivery_id: r.payout for r in deliveries(spark).collect()}
    assert got == {"d1": D("100.0000"), "d2": D("210.0000"), "d3": D("250.0050"), "d4": D("200.0000"),
                   "d5": D("100.0000"), "d6": D("150.0000")}


def test_default_ledger(spark):
    out = as_tuples(monthly_ledger(deliveries(spark), versions(spark)))
    assert out == [
        ("c1", "Ann", 2022, 7, 3, D("6500.05"), D("4.00"), D("1625.01"), D("560.01"), D("110.10"), D("664.60")),
        ("c1", "Ann", 2023, 7, 1, D("1000.00"), D("5.00"), D("250.00"), D("200.00"), D("20.00"), D("219.00")),
        ("c2", "Bob", 2022, 7, 1, D("2000.00"), D("3.00"), D("500.00"), D("100.00"), D("50.00"), D("147.50")),
        ("c2", "Bob", 2022, 8, 1, D("1000.02"), D("4.00"), D("250.01"), D("150.00"), D("0.00"), D("150.00")),
    ]


def test_reference_july_ledger(spark):
    out = as_tuples(july_reference_ledger(deliveries(spark), versions(spark)))
    expected = ("c1", "Ann", None, 7, 4, D("7500.05"), D("4.25"), D("1875.01"), D("760.01"), D("130.10"), D("883.60"))
    assert out == [expected[:2] + (2022,) + expected[3:], expected[:2] + (2023,) + expected[3:]]
