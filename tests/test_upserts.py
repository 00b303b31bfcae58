"""Tables of current rows end the same whatever the batches, and a repeated batch changes nothing."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from routehouse.operators.upserts import CurrentRows
from routehouse.plans.facts import Inputs, first_passing
from routehouse.plans.histories import feed_versions
from routehouse.plans.ledger import LEDGER_COLUMNS, monthly_ledger, price_deliveries, read_ledger, tariff
from routehouse.plans.running_ledger import RunningLedger, courier_ledger_incremental, names_before
from routehouse.session import job_folder

# Made up for the test: two object ids of different months, one other key and values that are null or tie.
ROWS = [("62b5f2a00000000000000001", 1, "a", 6), ("62b5f2a00000000000000001", 3, "b", 7), ("62b5f2a00000000000000001", 3, "c", 6),
        ("63b5f2a00000000000000002", 2, None, 6), ("63b5f2a00000000000000002", None, "x", 8), ("other", 5, "", 6)]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("newest", [True, False])
def test_any_order_of_batches_gives_the_chosen_row_of_each_key(spark, newest):
    pick = max if newest else min
    rank = lambda r: tuple((v is not None, v) for v in (r[1], r[2], r[3]))
    expected = sorted((pick((r for r in ROWS if r[0] == k), key=rank) for k in {r[0] for r in ROWS}))
    for order in list(itertools.permutations(range(3)))[::2]:
        table = CurrentRows(spark, job_folder(spark, "current"), ["key"], ["at"], newest=newest, by=["part"])
        for i in [*order, order[0]]:
            table.merge(spark.createDataFrame(ROWS[2 * i:2 * i + 2], "key string, at int, value string, part int"))
        assert sorted(tuple(r) for r in table.read().select("key", "at", "value", "part").collect()) == expected


def test_new_keys_leave_stored_files_alone(spark):
    table = CurrentRows(spark, job_folder(spark, "current"), ["key"], ["at"])
    files = lambda: {r[0] for r in table.read().select("_metadata.file_path").distinct().collect()}
    schema = "key string, at int"
    table.merge(spark.createDataFrame([(ROWS[0][0], 1), (ROWS[3][0], 1)], schema))
    first = files()
    table.merge(spark.createDataFrame([("62b5f2a00000000000000009", 1)], schema))
    second = files()
    assert first < second
    table.merge(spark.createDataFrame([(ROWS[3][0], 2)], schema))
    assert len(second - files()) == 1, "only the partition of the changed key is rewritten"


def test_running_ledger_equals_the_ledger_over_all_deliveries(spark, small):
    inputs = Inputs.load(spark, small)
    checked = inputs.checked().checkpoint()
    versions = feed_versions(inputs.couriers, "courier_id", "courier_name").checkpoint()
    expected = rows(monthly_ledger(price_deliveries(first_passing(checked), tariff(spark)), versions).select(*LEDGER_COLUMNS))
    root = job_folder(spark, "running")
    assert rows(courier_ledger_incremental(spark, small, windows_per_batch=150, root=root).select(*LEDGER_COLUMNS)) == expected

    # A repeated batch changes no month; withholding the first records and bringing them later gives the same ledger.
    passing, names = checked.where("check IS NULL"), names_before(versions, datetime(2999, 1, 1))
    assert RunningLedger(spark, root).merge(passing.where(F.month("delivery_ts") == 3), names) == 0
    late = RunningLedger(spark, job_folder(spark, "running"))
    early = F.pmod(F.xxhash64("fetched_at", "delivery_id"), F.lit(2)) == 0
    late.merge(passing.where(~early), names)
    assert late.merge(passing.where(early), names) > 0
    assert rows(read_ledger(spark, late.path).select(*LEDGER_COLUMNS)) == expected
