"""Warehouse loads: backfill, reruns, recovery after a stop, and day-by-day loads."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from routehouse.plans import facts, warehouse
from routehouse.session import job_folder

FIRST = warehouse.FIRST_DAY


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table_counts(wh):
    return {name: wh.read(layer, name).count() for layer, name, _ in warehouse.TABLES}


def test_backfill_equals_fact_and_rerun_changes_nothing(spark, small):
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_backfill"))
    warehouse.backfill(wh, small)
    before = table_counts(wh)
    ids = rows(wh.read("dds", "dm_couriers").select("id", "courier_id", "startdate"))
    warehouse.backfill(wh, small)
    assert table_counts(wh) == before
    assert rows(wh.read("dds", "dm_couriers").select("id", "courier_id", "startdate")) == ids
    assert rows(warehouse.delivery_fact_view(wh)) == rows(facts.fact_deliveries(spark, small))


def test_resume_after_stops_reaches_the_same_fact(spark, small):
    resumed = warehouse.resume_interrupted_backfill(spark, small, stops=(2, 7, 11))
    assert rows(resumed) == rows(facts.fact_deliveries(spark, small))


def test_daily_loads_match_the_set_based_result(spark, small):
    end = FIRST + timedelta(days=3)
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_days"))
    warehouse.run_days(wh, small, FIRST, end)
    expected = rows(warehouse.daily_load_fact(spark, small, FIRST, end))
    assert rows(warehouse.delivery_fact_view(wh)) == expected
    before = table_counts(wh)
    warehouse.load_day(wh, small, FIRST + timedelta(days=1))
    assert table_counts(wh) == before


def test_rerun_loads_records_that_reached_the_source_late(spark, small, tmp_path):
    late = facts.fact_deliveries(spark, small).orderBy("delivery_id").first().delivery_id
    feed = spark.read.parquet(f"{small}/delivery_feed.parquet")
    for name in ("courier_feed", "restaurant_feed", "order_docs", "user_docs"):
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed.where(~F.col("record").contains(late)).write.parquet(f"{tmp_path}/delivery_feed.parquet")
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_late"))
    warehouse.backfill(wh, str(tmp_path))
    assert late not in {r.delivery_id for r in warehouse.delivery_fact_view(wh).collect()}
    feed.where(F.col("record").contains(late)).write.mode("append").parquet(f"{tmp_path}/delivery_feed.parquet")
    warehouse.backfill(wh, str(tmp_path))
    assert rows(warehouse.delivery_fact_view(wh)) == rows(facts.fact_deliveries(spark, small))
    before = table_counts(wh)
    warehouse.backfill(wh, str(tmp_path))
    assert table_counts(wh) == before
    assert wh.read("stg", "quarantine").where("record IS NOT NULL").count() > 0


def test_create_is_repeatable_and_comments_the_mart(spark):
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_create"))
    first = rows(wh.create())
    assert rows(wh.create()) == first
    comments = {r[2]: r[4] for r in first if r[1] == "dm_courier_ledger"}
    assert comments["courier_reward_sum"].startswith("courier_order_sum")
    assert {r[0] for r in first} == {"stg", "dds", "cdm"}


def test_first_day_constant():
    assert FIRST == date(2022, 6, 25)


def test_every_step_repeated_adds_nothing(spark, small):
    wh = warehouse.Warehouse(spark, job_folder(spark, "test_steps"))
    warehouse.backfill(wh, small)
    before = table_counts(wh)
    lo, hi = warehouse._bounds(FIRST, warehouse.LAST_DAY)
    warehouse.stage_snapshots(wh, small, "courier_feed", "api_couriers", lo, hi, True)
    warehouse.stage_snapshots(wh, small, "restaurant_feed", "api_restaurants", lo, hi, True)
    warehouse.stage_deliveries(wh, small, lo, hi, True)
    warehouse.stage_orders(wh, small, lo, hi, True)
    warehouse.stage_users(wh, small, lo, hi, True)
    warehouse.load_addresses(wh, lo, hi, True)
    warehouse.load_timestamps(wh, lo, hi, True)
    warehouse.load_histories(wh, lo, hi, True)
    warehouse.load_orders(wh, lo, hi, True)
    warehouse.load_deliveries(wh, lo, hi)
    assert table_counts(wh) == before
