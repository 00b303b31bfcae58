"""The courier ledger kept current while delivery windows arrive.

Stored next to the ledger are the deliveries it rests on.  A batch of windows is
compared with them first, so only courier months whose deliveries really change
are computed again, and a batch that comes twice changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.timeparts import ntz
from routehouse.operators.updates import in_partitions, update_from
from routehouse.operators.upserts import CurrentRows
from routehouse.plans.facts import FACT_COLUMNS, FETCH_ORDER, POSITION, Inputs, checked_deliveries
from routehouse.plans.histories import courier_lookup, feed_versions
from routehouse.plans.ledger import (LEDGER_COLUMNS, ledger_measures, ledger_sums, price_deliveries, read_ledger,
                                     settlement_period, tariff)
from routehouse.session import job_folder
from routehouse.sinks import exists, rewrite_partitions, written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records

SETTLEMENT = ["settlement_year", "settlement_month"]
COURIER_MONTH = ["courier_id", *SETTLEMENT]


class RunningLedger:
    """The ledger and its deliveries, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/ledger"
        self.deliveries = CurrentRows(spark, f"{root}/deliveries", ["delivery_id"], FETCH_ORDER, newest=False, by=SETTLEMENT)

    def merge(self, passing: DataFrame, names: DataFrame) -> int:
        """Take in delivery records that passed all checks; returns how many courier months changed.

        ``names`` has each courier's current name.  The ledger is written before the
        deliveries: a run that stops in between finds the same changes again when
        the batch is repeated, and computes the same months.
        """
        columns = list(dict.fromkeys([*FACT_COLUMNS, *POSITION]))
        changes = self.deliveries.compare(settlement_period(passing.select(*columns)))
        affected = written(changes.new.unionByName(changes.old).select(*COURIER_MONTH).distinct(), "courier-months")
        months = [tuple(r) for r in affected.select(*SETTLEMENT).distinct().collect()]
        if not months:
            return 0
        rows, stored = changes.new, self.deliveries.read()
        if stored is not None:
            before = stored.where(in_partitions(months, SETTLEMENT)).join(affected, COURIER_MONTH, "left_semi")
            rows = rows.unionByName(before.select(*rows.columns).exceptAll(changes.old))
        sums = ledger_sums(price_deliveries(rows, tariff(self.spark)), COURIER_MONTH)
        ledger = ledger_measures(sums).join(names, "courier_id", "left").select(*LEDGER_COLUMNS)
        if exists(self.spark, self.path):
            others = read_ledger(self.spark, self.path).where(in_partitions(months, SETTLEMENT))
            ledger = ledger.unionByName(others.join(affected, COURIER_MONTH, "left_anti").select(*LEDGER_COLUMNS))
        rewrite_partitions(ledger, self.path, SETTLEMENT, months)
        self.deliveries.store(changes)
        return affected.count()

    def rename(self, names: DataFrame) -> int:
        """Show current names in all months; returns how many months held an outdated one."""
        return update_from(read_ledger(self.spark, self.path), self.path, names, ["courier_id"], SETTLEMENT)


def names_before(versions: DataFrame, end: datetime) -> DataFrame:
    """Each courier's name in the last version that began before ``end``."""
    known = versions.where(F.col("startdate") < ntz(end))
    return known.groupBy("courier_id").agg(F.max_by("courier_name", F.struct("startdate", "enddate")).alias("courier_name"))


def courier_ledger_incremental(spark: SparkSession, source_dir: str, windows_per_batch: int = 31,
                               root: str | None = None) -> DataFrame:
    """The ledger after all delivery windows were taken in, in order of their start.

    ``windows_per_batch`` consecutive windows are merged at a time, each time with
    the courier names known by then.  Given the ``root`` of an earlier run, only
    what has changed since is computed again.
    """
    inputs = Inputs.load(spark, source_dir)
    orders = written(inputs.order_fact().select("order_key").distinct(), "order-keys")
    couriers = written(courier_lookup(inputs.couriers), "courier-lookup")
    versions = written(feed_versions(inputs.couriers, "courier_id", "courier_name"), "courier-versions")
    feed = read_raw(spark, source_dir, "delivery_feed")
    days = sorted(r[0] for r in feed.select(F.to_date("window_start")).distinct().collect())
    ledger = RunningLedger(spark, root or job_folder(spark, "running_ledger"))
    for batch in (days[i:i + windows_per_batch] for i in range(0, len(days), windows_per_batch)):
        start = datetime(batch[0].year, batch[0].month, batch[0].day)
        end = datetime(batch[-1].year, batch[-1].month, batch[-1].day) + timedelta(days=1)
        arrived = feed.where((F.col("window_start") >= ntz(start)) & (F.col("window_start") < ntz(end)))
        checked = checked_deliveries(delivery_records(arrived), orders, couriers)
        ledger.merge(checked.where("check IS NULL"), names_before(versions, end))
    ledger.rename(names_before(versions, datetime(2999, 1, 1)))
    return read_ledger(spark, ledger.path)
