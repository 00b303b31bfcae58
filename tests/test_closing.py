"""Monthly closing, late deliveries, the ledger mart, and the share for analysts."""

from datetime import date

from pyspark.sql import functions as F

from routehouse.plans import closing, customers, facts, ledger, warehouse
from routehouse.session import job_folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_deliveries_complete_the_daily_loads(spark, small):
    daily = warehouse.daily_load_fact(spark, small)
    added = closing.reload_late_days(spark, small)
    ids = [r.delivery_id for r in daily.collect()] + [r.delivery_id for r in added.collect()]
    full = facts.fact_deliveries(spark, small)
    assert sorted(ids) == sorted(r.delivery_id for r in full.collect())
    assert set(rows(added)) <= set(rows(full))


def test_next_month():
    assert closing.next_month(date(2022, 11, 1)) == date(2022, 12, 1)
    assert closing.next_month(date(2022, 12, 1)) == date(2023, 1, 1)


def test_closed_months_hold_what_had_arrived(spark, small):
    closed = rows(closing.monthly_settlement_close(spark, small).select("courier_id", "settlement_year", "settlement_month",
                                                                        "orders_count"))
    counted = (closing.deliveries_by_close(spark, small).groupBy("courier_id", F.year("delivery_ts"), F.month("delivery_ts"))
               .agg(F.count("*").cast("int")))
    assert closed == rows(counted)
    full = {r[:3]: r[3] for r in rows(ledger.courier_ledger(spark, small).select(
        "courier_id", "settlement_year", "settlement_month", "orders_count"))}
    assert all(r[3] <= full[r[:3]] for r in closed)


def test_warehouse_fills_the_ledger_mart(spark, small):
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_mart"))
    warehouse.backfill(wh, small)
    expected = rows(ledger.courier_ledger(spark, small))
    assert rows(wh.read("cdm", "dm_courier_ledger")) == expected
    lo, hi = warehouse._bounds(date(2022, 8, 3), date(2022, 8, 3))
    warehouse.load_ledger(wh, lo, hi)
    assert rows(wh.read("cdm", "dm_courier_ledger")) == expected


def test_tokens_depend_on_the_secret_and_the_normalised_text(spark):
    deliveries = spark.createDataFrame(
        [("d1", "o1", "c1", "Main  Street 1 "), ("d2", "o2", "c1", "main street 1"), ("d3", "o3", "c2", "Side Street")],
        "delivery_id string, order_key string, courier_id string, address string").select(
        "*", F.lit("2022-07-01 10:00:00").cast("timestamp_ntz").alias("delivery_ts"), F.lit(5).alias("rate"),
        F.lit(1).alias("sum"), F.lit(1).alias("tip_sum"))
    orders = spark.createDataFrame([("o1", "u1"), ("o2", None)], "object_id string, user_id string")

    def share(secret):
        return {r.delivery_id: r for r in customers.pseudonymised(deliveries, orders, secret).collect()}

    one, again, other = share("a"), share("a"), share("b")  # secrets made up for the test
    assert one == again
    assert one["d1"].address_token == one["d2"].address_token != one["d3"].address_token
    assert one["d1"].courier_token == one["d2"].courier_token != other["d1"].courier_token
    assert one["d1"].customer_token and one["d2"].customer_token is None and one["d3"].customer_token is None
