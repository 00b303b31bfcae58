"""What a later day's load reads, rewrites and leaves alone, on a few invented records."""

import json
from datetime import date, datetime

import pytest
from routehouse.plans import  facts, warehouse
from routehouse.session import job_folder

# Object ids made in May 2022, June 2022 and July 2022.
MAY, JUNE, JULY = ("626e0000{:016x}", "62a00000{:016x}", "62cfffff{:016x}")
FEED = "fetched_at timestamp_ntz, page_offset int, record string"


def add(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def delivery(k, order, courier, ts, address):
    record = {"delivery_id": k, "order_id": order, "courier_id": courier, "delivery_ts": ts, "order_ts": ts, "address": address,
              "rate": 5, "sum": 100, "tip_sum": 10}
    day = datetime.fromisoformat(ts).replace(hour=0, minute=0)
    return (day, day.replace(hour=23), 0, json.dumps(record))


def order(k, ts):
    return (json.dumps({"_id": {"$oid": k}, "update_ts": {"$date": f"{ts}Z"}, "user": {"id": {"$oid": MAY.format(8)}},
                        "restaurant": {"id": {"$oid": MAY.format(9)}}, "statuses": [{"status": "CLOSED"}], "final_status": "CLOSED"}),)


def files(wh, layer, name):
    """The table's files by partition."""
    out = {}
    for path in wh.read(layer, name).inputFiles():
        out.setdefault(path.split("/")[-2], set()).add(path.split("/")[-1])
    return out


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A warehouse after a first day in June, and after late records and a day in July."""
    source = str(tmp_path_factory.mktemp("source"))
    feed = "window_start timestamp_ntz, " + FEED
    june, july = datetime(2022, 6, 25), datetime(2022, 7, 20)
    names = [(june, 0, json.dumps({"_id": k.format(1), "name": name})) for k, name in ((MAY, "Ann"), (JUNE, "Bo"))]
    add(spark, source, "courier_feed", FEED, names)
    add(spark, source, "restaurant_feed", FEED, [(june, 0, json.dumps({"_id": MAY.format(9), "name": "Cafe"}))])
    add(spark, source, "user_docs", "doc string", [(json.dumps({"_id": {"$oid": MAY.format(8)}, "update_ts": {"$date": "2022-06-25T01:00:00Z"},
                                                                 "name": "Cy", "login": "cy"}),)])
    add(spark, source, "order_docs", "doc string", [order(JUNE.format(5), "2022-06-25T10:00:00")])
    add(spark, source, "delivery_feed", feed, [delivery(JUNE.format(6), JUNE.format(5), MAY.format(1), "2022-06-25 11:00:00", "b street")])
    wh = warehouse.Warehouse(spark, job_folder(spark, "daily"))
    warehouse.load_day(wh, source, june.date(), june.date())
    tables = [("dds", n) for n in ("dm_addresses", "dm_timestamps", "dm_couriers", "dm_deliveries")] + [("stg", "api_deliveries")]
    before = {name: (wh.read(layer, name).collect(), files(wh, layer, name)) for layer, name in tables}

    # Late for June: an earlier instant at an address that sorts first.  In July: one courier has another name.
    add(spark, source, "delivery_feed", feed, [delivery(JUNE.format(7), JUNE.format(5), MAY.format(1), "2022-06-25 02:00:00", "a street"),
                                               delivery(JULY.format(6), JULY.format(5), JUNE.format(1), "2022-07-20 11:00:00", "b street")])
    add(spark, source, "order_docs", "doc string", [order(JULY.format(5), "2022-07-20T10:00:00")])
    add(spark, source, "courier_feed", FEED, [(july, 0, json.dumps({"_id": JUNE.format(1), "name": "Bob"}))])
    late = warehouse.Warehouse(spark, wh.root)
    warehouse.load_day(late, source, june.date(), june.date())
    last = warehouse.Warehouse(spark, wh.root)
    warehouse.load_day(last, source, july.date(), june.date())
    return before, last, source


def test_late_records_change_no_stored_id(loaded):
    before, wh, _ = loaded
    for name, keys in (("dm_addresses", ["address"]), ("dm_timestamps", ["ts"]), ("dm_couriers", ["courier_id", "startdate"]),
                       ("dm_deliveries", ["delivery_id"])):
        ids = {tuple(r[k] for k in keys): r.id for r in wh.read("dds", name).collect()}
        assert len(set(ids.values())) == len(ids) > len(before[name][0]) > 0
        assert all(ids[tuple(r[k] for k in keys)] == r.id for r in before[name][0])


def test_a_renamed_courier_rewrites_one_partition(loaded):
    before, wh, _ = loaded
    old, new = before["dm_couriers"][1], files(wh, "dds", "dm_couriers")
    assert set(old) == set(new) == {"id_month=202205", "id_month=202206"}
    assert old["id_month=202205"] == new["id_month=202205"] and old["id_month=202206"] != new["id_month=202206"]
    names = {(r.courier_name, r.enddate.year) for r in wh.read("dds", "dm_couriers").collect()}
    assert names == {("Ann", 2999), ("Bo", 2022), ("Bob", 2999)}


def test_a_day_reads_the_partitions_of_its_keys(loaded, spark):
    _, wh, _ = loaded
    batch = spark.createDataFrame([(JULY.format(6),)], "delivery_id string")
    plan = wh.around("dds", "dm_deliveries", batch, "delivery_id")._jdf.queryExecution().executedPlan().toString()
    assert "202207" in plan.split("PartitionFilters: ")[1].split("]")[0]
    day = warehouse._staged_between(wh, "api_deliveries", datetime(2022, 7, 20), datetime(2022, 7, 21), False)
    assert [r.object_id for r in day.collect()] == [JULY.format(6)]
    assert "event_month" in day._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("]")[0]


def test_rows_tell_which_load_brought_them(loaded):
    _, wh, _ = loaded
    found = {r.delivery_id: r.load_id for r in wh.read("dds", "dm_deliveries").collect()}
    assert len(set(found.values())) == 3 and found[JULY.format(6)] == wh.load_id


def test_ledger_months_show_current_names(loaded):
    _, wh, _ = loaded
    found = {(r.courier_name, r.settlement_month, r.orders_count) for r in wh.read("cdm", "dm_courier_ledger").collect()}
    assert found == {("Ann", 6, 2), ("Bob", 7, 1)}
