"""Audits between systems: payouts against corrections, bonus balances, orders against deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.money import cents, dec
from routehouse.functions.timeparts import month_start
from routehouse.plans.bonus import BONUS_LATEST_BALANCE_SQL, OUTBOX_OBJECTS_SQL, latest_balances, outbox_amount_sql, \
    typed_events
from routehouse.plans.facts import FETCH_ORDER, PASSING_DELIVERIES_CTES, Inputs
from routehouse.plans.ledger import TIP_SHARE, price_deliveries, tariff
from routehouse.plans.reports import LATEST_ORDERS_SQL, latest_orders
from routehouse.sources.raw import read_raw
from routehouse.sources.records import delivery_records, valid


def payout_changes(passing: DataFrame, bands: DataFrame) -> DataFrame:
    """What each later record of a delivery changes: the new reward added, the former one taken back.

    Two rows per changed record: ``delivery_id, courier_id, settlement (first day of its month),
    adjustment_month, amount``.
    """
    reward = F.coalesce(F.col("payout"), dec("0")) + F.col("tip_sum") * dec(TIP_SHARE)
    columns = ["delivery_id", *FETCH_ORDER, "courier_id", month_start("delivery_ts").alias("settlement"),
               reward.cast("decimal(24,4)").alias("reward")]
    rewards = price_deliveries(passing, bands).select(*columns).distinct()
    # Everything after the fetch order only makes the order of exact ties the same on every run.
    w = Window.partitionBy("delivery_id").orderBy(*FETCH_ORDER, "courier_id", "settlement", "reward")
    former = F.lag(F.struct("courier_id", "settlement", "reward")).over(w)
    later = rewards.withColumn("former", former).where(F.col("former").isNotNull())
    changes = F.array(
        F.struct("courier_id", "settlement", F.col("reward").alias("amount")),
        F.struct("former.courier_id", "former.settlement", (-F.col("former.reward")).alias("amount")))
    return later.select("delivery_id", month_start("fetched_at").alias("adjustment_month"),
                        F.inline(changes).alias("courier_id", "settlement", "amount"))


def courier_payout_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much late corrections change each courier's reward for past months, per month of arrival."""
    passing = Inputs.load(spark, source_dir).checked().where(F.col("check").isNull())
    late = payout_changes(passing, tariff(spark)).where(F.col("adjustment_month") > F.col("settlement"))
    keys = ["courier_id", "settlement", "adjustment_month"]
    per_delivery = late.groupBy("delivery_id", *keys).agg(F.sum("amount").alias("amount")).where("amount != 0")
    return (per_delivery.groupBy(*keys).agg(F.count(F.lit(1)).alias("deliveries"), F.sum("amount").alias("amount"))
            .select("courier_id", F.year("settlement").alias("settlement_year"),
                    F.month("settlement").alias("settlement_month"), "adjustment_month", "deliveries",
                    cents(F.col("amount")).alias("adjustment")))


def bonus_balance_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus users whose latest balance differs from the points granted minus spent up to it."""
    balances = latest_balances(spark, source_dir).select("user_id", "balance", F.col("event_ts").alias("balance_ts"),
                                                         F.col("id").alias("_balance_id"))
    accounts = read_raw(spark, source_dir, "bonus_users").select(F.col("id").alias("user_id"), "order_user_id")
    balances = accounts.join(balances, "user_id")

    def amount(name: str):
        return F.coalesce(J.number(J.field(F.col("value"), name), "decimal(38,12)"), F.lit(0).cast("decimal(38,12)"))

    points = typed_events(spark, source_dir, "bonus_transaction").select(
        "user_id", "event_ts", "id", (amount("bonus_grant") - amount("bonus_payment")).alias("points"))
    before = F.struct("event_ts", "id") <= F.struct("balance_ts", "_balance_id")
    expected = (points.join(balances.select("user_id", "balance_ts", "_balance_id"), "user_id").where(before)
                .groupBy("user_id").agg(F.sum("points").alias("points")))
    rows = balances.join(expected, "user_id", "left").withColumn(
        "expected", cents(F.coalesce("points", F.lit(0)), "decimal(20,2)"))
    return (rows.withColumn("drift", (F.col("balance") - F.col("expected")).cast("decimal(20,2)"))
            .where("drift != 0").select("user_id", "order_user_id", "balance", "balance_ts", "expected", "drift"))


def order_delivery_issues(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Disagreements between orders and deliveries, a row per order and issue.

    ``orders`` has one row per order (``object_id, final_status, cost``);
    ``deliveries`` any number of records (``order_id, delivery_id, sum``).
    ``delivered_not_closed`` is said of known orders only; unknown ones have
    their own issue.
    """
    orders = orders.select(F.col("object_id").alias("order_id"), "final_status", F.lit(True).alias("known"),
                           F.round("cost", 2).try_cast("decimal(14,2)").alias("order_cost"))
    deliveries = deliveries.where(F.col("order_id").isNotNull())
    # Paid amounts are joined on order and amount together, so an order with very many records is never one task's.
    paid = deliveries.select("order_id", F.col("sum").alias("order_cost"), F.lit(True).alias("paid")).distinct()
    counts = deliveries.groupBy("order_id").agg(F.count_distinct("delivery_id").alias("deliveries"))
    rows = (orders.join(paid, ["order_id", "order_cost"], "left").join(counts, "order_id", "full")
            .withColumn("deliveries", F.coalesce("deliveries", F.lit(0))))
    delivered, closed = F.col("deliveries") > 0, F.col("final_status").eqNullSafe("CLOSED")
    known = F.col("known").isNotNull()
    issues = {
        "closed_not_delivered": closed & ~delivered,
        "delivered_not_closed": known & delivered & ~closed,
        "unknown_order": delivered & ~known,
        "several_deliveries": F.col("deliveries") > 1,
        "amount_differs": delivered & F.col("order_cost").isNotNull() & F.col("paid").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return rows.select("order_id", F.explode(found).alias("issue"), "order_cost", "deliveries")


def order_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders never delivered, deliveries of open or unknown orders, and differing amounts."""
    orders = latest_orders(read_raw(spark, source_dir, "order_docs"), "final_status", "cost")
    deliveries = valid(delivery_records(read_raw(spark, source_dir, "delivery_feed")))
    return order_delivery_issues(orders, deliveries.select("order_id", "delivery_id", "sum"))


# Reference SQL (DuckDB, raw tables as views): reward changes that arrive after their settlement month.
COURIER_PAYOUT_ADJUSTMENTS_SQL = PASSING_DELIVERIES_CTES + """,
bands AS (
  SELECT * FROM (VALUES (100.00, 0.00, 4.00, 5), (150.00, 4.00, 4.50, 7), (175.00, 4.50, 4.90, 8),
                        (200.00, 4.90, 100.00, 10)) AS b(floor, low, high, percent)),
rewards AS (
  SELECT DISTINCT delivery_id, fetched_at, window_start, page_offset, tip_sum, rate, courier_id,
         CAST(date_trunc('month', delivery_ts) AS DATE) AS settlement,
         coalesce(greatest(CAST(sum * percent * 0.01 AS DECIMAL(20,4)), CAST(floor AS DECIMAL(20,4))), 0)
           + CAST(tip_sum * 0.95 AS DECIMAL(20,4)) AS reward
  FROM passing LEFT JOIN bands ON rate >= low AND rate < high),
chained AS (
  SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS adjustment_month,
         lag(courier_id) OVER w AS old_courier, lag(settlement) OVER w AS old_settlement, lag(reward) OVER w AS old_reward
  FROM rewards
  WINDOW w AS (PARTITION BY delivery_id ORDER BY fetched_at, window_start, page_offset, tip_sum, rate, courier_id,
               settlement, reward)),
changes AS (
  SELECT delivery_id, courier_id, settlement, adjustment_month, reward AS amount FROM chained WHERE old_reward IS NOT NULL
  UNION ALL
  SELECT delivery_id, old_courier, old_settlement, adjustment_month, -old_reward FROM chained WHERE old_reward IS NOT NULL),
per_delivery AS (
  SELECT delivery_id, courier_id, settlement, adjustment_month, sum(amount) AS amount FROM changes
  WHERE adjustment_month > settlement GROUP BY ALL HAVING sum(amount) <> 0)
SELECT courier_id, CAST(year(settlement) AS INTEGER) AS settlement_year,
       CAST(month(settlement) AS INTEGER) AS settlement_month, adjustment_month, count(*) AS deliveries,
       CAST(round(sum(amount), 2) AS DECIMAL(14,2)) AS adjustment
FROM per_delivery GROUP BY courier_id, settlement, adjustment_month
"""

# Reference SQL (DuckDB, raw tables as views): balances that differ from the transactions up to them.
BONUS_BALANCE_DRIFT_SQL = f"""
WITH balances AS ({BONUS_LATEST_BALANCE_SQL}),
changes AS (
  SELECT user_id, event_ts, max(id) AS id FROM ({OUTBOX_OBJECTS_SQL})
  WHERE event_type = 'user_balance_change' AND {outbox_amount_sql('$.balance')} IS NOT NULL GROUP BY ALL),
tx AS (
  SELECT user_id, event_ts, id,
         coalesce({outbox_amount_sql('$.bonus_grant')}, 0) - coalesce({outbox_amount_sql('$.bonus_payment')}, 0) AS points
  FROM ({OUTBOX_OBJECTS_SQL}) WHERE event_type = 'bonus_transaction'),
audited AS (
  SELECT b.user_id, b.order_user_id, b.balance, b.balance_ts,
         CAST(round(coalesce(sum(t.points), 0), 2) AS DECIMAL(20,2)) AS expected
  FROM balances b JOIN changes c ON c.user_id = b.user_id AND c.event_ts = b.balance_ts
  LEFT JOIN tx t ON t.user_id = b.user_id AND (t.event_ts, t.id) <= (c.event_ts, c.id)
  GROUP BY ALL)
SELECT *, CAST(balance - expected AS DECIMAL(20,2)) AS drift FROM audited WHERE balance <> expected
"""

# Reference SQL (DuckDB, raw tables as views): issues between orders and deliveries.
ORDER_DELIVERY_RECONCILIATION_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
recs AS (
  SELECT record->>'$.delivery_id' AS delivery_id,
         CASE WHEN json_type(record, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN record->>'$.order_id' END AS order_id,
         CASE WHEN json_type(record, '$.sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
              THEN round(TRY_CAST(trim(record->>'$.sum') AS DECIMAL(38,18)), 2) END AS amount
  FROM delivery_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.delivery_id') = 'VARCHAR'
    AND json_type(record, '$.delivery_ts') = 'VARCHAR' AND TRY_CAST(record->>'$.delivery_ts' AS TIMESTAMP) IS NOT NULL),
per_order AS (
  SELECT order_id, count(DISTINCT delivery_id) AS deliveries, list(DISTINCT amount) AS amounts
  FROM recs WHERE order_id IS NOT NULL GROUP BY order_id),
joined AS (
  SELECT coalesce(o.order_id, d.order_id) AS order_id, o.order_id IS NOT NULL AS known, final_status,
         CAST(round(cost, 2) AS DECIMAL(14,2)) AS order_cost, coalesce(deliveries, 0) AS deliveries, amounts
  FROM latest o FULL JOIN per_order d ON o.order_id = d.order_id)
SELECT order_id, 'closed_not_delivered' AS issue, order_cost, deliveries FROM joined
WHERE final_status = 'CLOSED' AND deliveries = 0
UNION ALL SELECT order_id, 'delivered_not_closed', order_cost, deliveries FROM joined
WHERE known AND deliveries > 0 AND final_status IS DISTINCT FROM 'CLOSED'
UNION ALL SELECT order_id, 'unknown_order', order_cost, deliveries FROM joined WHERE NOT known
UNION ALL SELECT order_id, 'several_deliveries', order_cost, deliveries FROM joined WHERE deliveries > 1
UNION ALL SELECT order_id, 'amount_differs', order_cost, deliveries FROM joined
WHERE deliveries > 0 AND order_cost IS NOT NULL AND NOT coalesce(list_contains(amounts, order_cost), false)
"""
