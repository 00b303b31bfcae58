"""Streams give the same result when a batch is replayed or a record is sent again."""

import json
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd

from routehouse.session import job_folder
from routehouse.sinks import append
from routehouse.streaming.deliveries import FEED_SCHEMA, FirstRecords, count_deliveries_per_hour_stream
from routehouse.streaming.outbox import new_rows


def test_replayed_outbox_batch_adds_nothing(spark):
    batch = spark.createDataFrame([(0, "a"), (1, "b"), (1, "b"), (7, "c")], "id bigint, event_value string")
    target = f"{job_folder(spark, 'replay')}/events"
    first = new_rows(spark, batch, target)
    assert sorted(r.id for r in first.collect()) == [0, 1, 7]
    append(first, target)
    assert new_rows(spark, batch, target).count() == 0
    more = spark.createDataFrame([(7, "c"), (9, "d")], "id bigint, event_value string")
    assert [r.id for r in new_rows(spark, more, target).collect()] == [9]


def test_hourly_count_takes_the_first_fetched_record(spark):
    """Made-up records: deliveries re-sent with other sums, within a batch and later, in any row order."""
    def record(delivery, at, value, fetched, page=0):
        text = json.dumps({"delivery_id": delivery, "delivery_ts": f"2023-01-{at}:00.000000", "sum": value})
        return datetime(2023, 1, 1), datetime(2023, 1, fetched), page, text

    beat = lambda year: (datetime(year, 1, 1), datetime(year, 1, 1), 0, json.dumps({"delivery_ts": f"{year}-01-01 00:00:00.000000"}))
    batches = [
        [record("a", "01 10:05", 30, 3), record("a", "01 10:05", 10, 2), record("a", "01 10:05", 20, 2, page=50),
         record("b", "01 10:40", 5, 2), record("late", "01 10:50", 99, 20)],
        [record("a", "01 10:05", 40, 4), record("b", "01 11:10", 6, 4), record("c", "01 11:20", None, 4)],
        [beat(2999)], [beat(2999)]]
    folder = job_folder(spark, "hours")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{folder}/landing/{n}")
        count_deliveries_per_hour_stream(spark, f"{folder}/landing", f"{folder}/hours", f"{folder}/checkpoint")
    hours = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/hours").collect())
    assert hours == [(datetime(2023, 1, 1, 10), 2, Decimal("15.00")), (datetime(2023, 1, 1, 11), 1, None)]


def test_first_records_read_their_state_once_for_many_deliveries():
    """Made-up deliveries; the state is a list that counts how often it is used."""
    class State(list):
        calls = 0

        def get(self):
            self.calls += 1
            return iter(list(self))

        def appendList(self, rows):
            self.calls += 1
            self.extend(rows)

        def put(self, rows):
            self.calls += 1
            self[:] = rows

    day = 86_400_000
    state = State()
    step = FirstRecords(days=8)
    step.init(SimpleNamespace(getListState=lambda name, schema: state))

    def counted(ids, at, watermark):
        rows = pd.DataFrame({"delivery_id": ids, "event_time": pd.Timestamp(at, unit="ms"), "at": at, "value": Decimal("1.00"),
                             "fetched": at, "window": 0, "page": 0})
        return sum(map(len, step.handleInputRows((0,), iter([rows, rows]), SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark))))

    ids = [str(n) for n in range(500)]
    assert counted(ids, 20 * day, 0) == 500 and state.calls == 2
    assert counted(ids[:10] + ["new"], 21 * day, 12 * day) == 1 and len(state) == 501
    assert counted(["later"], 40 * day, 29 * day) == 1 and state == [("later", 40 * day)]
