"""Delivery feed streams: staging every distinct payload once, and hourly delivery counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from routehouse.functions.timeparts import as_instant, as_wall_time
from routehouse.operators.dedup import absent_rows
from routehouse.operators.upserts import CurrentRows
from routehouse.plans.facts import POSITION
from routehouse.sinks import append, written
from routehouse.sources.records import delivery_records, valid
from routehouse.streaming.common import file_stream, run_until_caught_up, state_on_disk, stored

FEED_SCHEMA = "window_start timestamp_ntz, fetched_at timestamp_ntz, page_offset int, record string"
ALLOWED_LATENESS_DAYS = 7
# Deliveries are dealt by id to this many groups of state.  A checkpoint holds for one number only.
STATE_GROUPS = 1024


def stage_delivery_stream(spark: SparkSession, landing: str, staged: str, quarantine: str,
                          checkpoint: str) -> None:
    """Stage each distinct (delivery_id, payload) once, as of its earliest fetch.

    New payloads are appended.  A batch is compared only with what is staged in
    the partitions of its deliveries.  Replays add nothing, and a copy fetched
    earlier but arriving later takes the place of the staged one.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        recs = delivery_records(batch).drop("obj").persist()
        try:
            bad = recs.where(F.col("reason").isNotNull()).select(
                F.lit("delivery_feed").alias("source"), F.col("record").alias("raw"), "reason",
                "fetched_at", "window_start", "page_offset")
            old_bad = stored(spark, quarantine)
            if old_bad is not None:
                bad = absent_rows(written(bad, "rejected"), old_bad, ["fetched_at", "window_start", "page_offset", "raw"])
            append(bad, quarantine)
            rows = valid(recs).select(F.col("delivery_id").alias("object_id"), F.sha2("payload", 256).alias("payload_hash"),
                                      F.col("delivery_ts").alias("object_ts"), F.col("payload").alias("object_value"), *POSITION)
            CurrentRows(spark, staged, ["object_id", "payload_hash"], [*POSITION, "object_ts"], newest=False).merge(rows)
        finally:
            recs.unpersist()

    run_until_caught_up(file_stream(spark, landing, FEED_SCHEMA), checkpoint, merge)


class FirstRecords(StatefulProcessor):
    """Passes on one record for each delivery: of the batch that brings it, the first in fetch order.

    Deliveries come in groups, and a group's state is read once a batch, not once
    for each delivery.  What was counted is forgotten some time after the watermark is
    past ``days`` after the delivery, when any further record of it would be late.
    """

    def __init__(self, days: int):
        self.kept_for = days * 86_400_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getListState("counted", "delivery_id string, at bigint")

    def handleInputRows(self, key, rows, timerValues):
        arrived = pd.concat(rows).sort_values(["fetched", "window", "page", "at", "value"]).drop_duplicates("delivery_id")
        known = list(self.counted.get())
        new = arrived[~arrived["delivery_id"].isin({delivery for delivery, _ in known})]
        added = list(zip(new["delivery_id"].tolist(), new["at"].tolist()))
        open_ones = [(delivery, at) for delivery, at in known if at + self.kept_for > timerValues.getCurrentWatermarkInMs()]
        if len(open_ones) < len(known) and open_ones + added:
            self.counted.put(open_ones + added)
        elif len(open_ones) < len(known):
            self.counted.clear()
        elif added:
            self.counted.appendList(added)
        yield new[["event_time", "value"]]

    def close(self) -> None:
        pass


def hourly_deliveries(records: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Deliveries per hour of delivery time, each delivery counted once, late records dropped.

    Of a delivery's records the first in fetch order counts, if batches arrive in that order.
    The stream must be started inside ``state_on_disk``.

    A record counts only if it was fetched at most ``lateness_days`` after its
    delivery time.  The watermark trails the newest delivery time by one day
    more than that, so no countable record is ever behind it, and an hour is
    emitted once, when no countable record for it can still arrive.
    """
    # A delivery can't be reported before it happened; one such date would close every open hour.
    happened = F.col("delivery_ts") <= F.timestamp_add("DAY", F.lit(1), F.col("fetched_at"))
    timed = (records.where(F.col("delivery_ts").isNotNull() & happened)
             .withColumn("event_time", as_instant(F.col("delivery_ts")))
             .withColumn("_counted", F.col("reason").isNull()
                         & (F.col("fetched_at") <= F.timestamp_add("DAY", F.lit(lateness_days), F.col("delivery_ts")))))
    watermarked = timed.withWatermark("event_time", f"{lateness_days + 1} days")
    # Every timed record moves event time forward, counted or not.  The filter is one expression naming the
    # event-time column, so Catalyst keeps it above the watermark instead of pushing it below.
    counted = watermarked.where(F.when(F.col("_counted"), F.col("event_time")).isNotNull())
    number = lambda value, name: F.coalesce(value, F.lit(0)).cast("bigint").alias(name)
    once = (counted.select("delivery_id", "event_time", F.unix_millis("event_time").alias("at"), F.col("sum").alias("value"),
                           number(F.unix_micros(as_instant(F.col("fetched_at"))), "fetched"),
                           number(F.unix_micros(as_instant(F.col("window_start"))), "window"), number(F.col("page_offset"), "page"))
            .withColumn("_group", F.pmod(F.xxhash64("delivery_id"), F.lit(STATE_GROUPS)))
            .groupBy("_group").transformWithStateInPandas(FirstRecords(lateness_days + 1), "event_time timestamp, value decimal(14,2)",
                                                          "append", "eventTime", eventTimeColumnName="event_time"))
    hours = once.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("value").alias("_value"))
    return hours.select(as_wall_time(F.col("window.start")).alias("hour_start"), "deliveries",
                        F.col("_value").cast("decimal(20,2)").alias("order_value"))


def count_deliveries_per_hour_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                     lateness_days: int = ALLOWED_LATENESS_DAYS) -> None:
    """Append each hour's final delivery count to ``target`` as the feed streams in."""
    stream = delivery_records(file_stream(spark, landing, FEED_SCHEMA))
    with state_on_disk(spark):
        run_until_caught_up(hourly_deliveries(stream, lateness_days), checkpoint, sink={"path": target})
