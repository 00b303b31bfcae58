"""Monthly order snapshots: what is kept, what counts as a change, against plain Python."""

import json
from datetime import datetime

import pytest

from routehouse.plans import snapshot_changes
from routehouse.plans.snapshot_changes import order_snapshot_changes
from routehouse.session import job_folder
from routehouse.sinks import TimedSnapshots, generations

MONTHS = [datetime(2022, m, 1) for m in (8, 9, 10, 11)]


def version(k, ts, **fields):
    """An invented order document."""
    return json.dumps({"_id": {"$oid": k}, "update_ts": {"$date": ts}, **fields})


def test_changes_are_told_by_value(spark, tmp_path):
    docs = [version("a", "2022-07-05T00:00:00Z", cost=10, bonus_grant=1, tags=[1, {"x": 1, "y": 2}]),
            version("a", "2022-08-01T00:00:00Z", cost=12.5, bonus_grant=1, tags=[1, {"y": 2, "x": 1}]),
            version("b", "2022-07-31T23:59:59Z", bonus_grant=2, note='says "7.0"'),
            version("b", "2022-09-30T00:00:00Z", note='says "7.0"', bonus_grant=2),
            version("b", "2022-10-02T00:00:00Z", note='says "7"', bonus_grant=2, promo=None),
            version("c", "2022-10-31T00:00:00Z", cost=1), version("c", "2022-11-01T00:00:00Z", cost=2), "{broken", "[1]",
            '{"_id": {"$oid": "d"}, "update_ts": {"$date": "2022-07-01T00:00:00Z"}, "cost": 100, "list": [2.50, 3]}',
            '{"_id": {"$oid": "d"}, "update_ts": {"$date": "2022-08-02T00:00:00Z"}, "cost": 1e2, "list": [2.5, 3.0]}']
    spark.createDataFrame([(d,) for d in docs + docs], "doc string").write.parquet(f"{tmp_path}/order_docs.parquet")
    rows = order_snapshot_changes(spark, str(tmp_path), MONTHS).collect()
    assert sorted((r.refreshed_at.month, r.order_id, r.change, r.changed_fields) for r in rows) == [
        (8, "a", "added", None), (8, "b", "added", None), (8, "d", "added", None), (9, "a", "changed", "cost"),
        (11, "b", "changed", "note,promo"), (11, "c", "added", None)]


def test_the_previous_snapshot_stays_readable(spark):
    snapshots = TimedSnapshots(spark, f"{job_folder(spark, 'snapshots')}/t")
    assert snapshots.read() is None and snapshots.latest() is None
    for k, month in enumerate(MONTHS[:3]):
        snapshots.refresh(spark.range(k + 1), month)
    assert len(generations(spark, snapshots.table)) == 2 and snapshots.latest() == MONTHS[2]
    assert snapshots.read().count() == 3 and snapshots.read(datetime(2022, 9, 15)).count() == 2
    assert snapshots.read(datetime(2022, 8, 15)) is None
    with pytest.raises(ValueError, match="empty"):
        snapshots.refresh(spark.range(0), MONTHS[3])
    with pytest.raises(ValueError, match="newer"):
        snapshots.refresh(spark.range(1), MONTHS[0])
    assert snapshots.read().count() == 3
    # What another run published isn't this one's to remove.
    other = TimedSnapshots(spark, snapshots.table)
    other.refresh(spark.range(4), MONTHS[3])
    assert len(generations(spark, snapshots.table)) == 3


def test_updates_are_looked_up_among_orders_of_their_months(spark, monkeypatch):
    old, new = "62bf0000" + "0" * 16, "63500000" + "0" * 16  # made in July and October 2022
    docs = lambda *rows: spark.createDataFrame([(k, ts, 1, '{"n":%d}' % n, None) for k, ts, n in rows],
                                               "object_id string, update_ts timestamp_ntz, bonus_grant int, payload string, reason string")
    snapshots, compared = TimedSnapshots(spark, f"{job_folder(spark, 'snapshots')}/t"), []
    snapshot_changes.refresh(snapshots, docs((old, MONTHS[0], 1), (new, MONTHS[0], 1)), MONTHS[1])
    changed_rows = snapshot_changes.changed_rows
    monkeypatch.setattr(snapshot_changes, "changed_rows", lambda before, after: compared.append(before) or changed_rows(before, after))
    changes = snapshot_changes.refresh(snapshots, docs((new, MONTHS[1], 2)), MONTHS[2]).collect()
    assert [(r.order_id, r.change) for r in changes] == [(new, "changed")]
    assert {r.object_id: r.object_value for r in snapshots.read().collect()} == {old: '{"n":1}', new: '{"n":2}'}
    assert [r.object_id for r in compared[0].collect()] == [new]
