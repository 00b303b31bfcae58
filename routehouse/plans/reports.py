"""Operational reports over the delivery fact, the ledger and the latest order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions.money import cents, exact_mean
from routehouse.functions.timeparts import minutes_between, month_start, seconds_between
from routehouse.operators.dedup import last_per_key
from routehouse.operators.quantiles import exact_percentile_disc
from routehouse.plans.facts import FACT_DELIVERIES_SQL, Inputs, first_passing, last_passing
from routehouse.plans.histories import feed_versions
from routehouse.plans.ledger import (COURIER_LEDGER_SQL, DELIVERY_PAYOUT_SQL, monthly_ledger, price_deliveries,
                                     tariff)
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, restaurant_documents, valid

SESSION_GAP_MINUTES = 45
ORDER_STATUSES = ("OPEN", "COOKING", "DELIVERING", "CLOSED", "CANCELLED")


def delivery_fact(spark: SparkSession, source_dir: str, extra: tuple = ()) -> DataFrame:
    return first_passing(Inputs.load(spark, source_dir).checked(), extra)


# --- couriers -------------------------------------------------------------------------------

def sessions(fact: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Work sessions: maximal runs of a courier's deliveries at most ``gap_minutes`` apart.

    Runs are first found inside each (courier, day), so a courier with a large
    share of all deliveries is spread over many tasks; the much smaller per-day
    summaries are then stitched across midnight per courier.
    """
    rows = fact.select("courier_id", "delivery_ts", "sum").withColumn("_day", F.to_date("delivery_ts"))

    def new_run(prev_end, start):
        return prev_end.isNull() | (start > F.timestamp_add("MINUTE", F.lit(gap_minutes), prev_end))

    w = Window.partitionBy("courier_id", "_day").orderBy("delivery_ts")
    rows = (rows.withColumn("_new", new_run(F.lag("delivery_ts").over(w), F.col("delivery_ts")).cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    parts = rows.groupBy("courier_id", "_day", "_run").agg(
        F.min("delivery_ts").alias("_start"), F.max("delivery_ts").alias("_end"),
        F.count(F.lit(1)).alias("_n"), F.sum("sum").alias("_value"))
    w2 = Window.partitionBy("courier_id").orderBy("_start")
    prev_end = F.max("_end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    parts = (parts.withColumn("_new", new_run(prev_end, F.col("_start")).cast("int"))
             .withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    out = parts.groupBy("courier_id", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").alias("deliveries"), F.sum("_value").alias("_value"))
    return out.select("courier_id", "session_start", "session_end", "deliveries",
                      F.col("_value").cast("decimal(20,2)").alias("order_value"),
                      minutes_between(F.col("session_end"), F.col("session_start")).alias("minutes"))


def courier_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each courier's deliveries grouped into sessions separated by more than 45 minutes."""
    return sessions(delivery_fact(spark, source_dir))


def courier_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and day: deliveries, order value, tips, mean rating, first and last time."""
    fact = delivery_fact(spark, source_dir)
    return (fact.groupBy("courier_id", F.to_date("delivery_ts").alias("delivery_date"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("sum").alias("_value"),
                 F.sum("tip_sum").alias("_tips"), F.sum(F.col("rate").cast("bigint")).alias("_rates"),
                 F.min("delivery_ts").alias("first_ts"), F.max("delivery_ts").alias("last_ts"))
            .select("courier_id", "delivery_date", "deliveries",
                    F.col("_value").cast("decimal(20,2)").alias("order_value"),
                    F.col("_tips").cast("decimal(20,2)").alias("tips"),
                    cents(exact_mean(F.col("_rates"), F.col("deliveries")), "decimal(4,2)").alias("rate_avg"),
                    "first_ts", "last_ts"))


def top_couriers_monthly(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ten best-paid couriers of each settlement month, by courier reward."""
    inputs = Inputs.load(spark, source_dir)
    priced = price_deliveries(first_passing(inputs.checked()), tariff(spark))
    ledger = monthly_ledger(priced, feed_versions(inputs.couriers, "courier_id", "courier_name"))
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc(), F.col("courier_id").asc())
    return (ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("settlement_year", "settlement_month", "rank", "courier_id", "courier_name",
                    "courier_reward_sum"))


def rating_band_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of deliveries and payout in each payout band, per month."""
    priced = price_deliveries(delivery_fact(spark, source_dir), tariff(spark))
    banded = priced.where(F.col("percent_revenue").isNotNull())
    out = (banded.groupBy(F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month"),
                          "percent_revenue")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("payout").alias("_payout"),
                F.count_if(F.col("payout") == F.col("min_revenue")).alias("on_minimum")))
    month_total = F.sum("deliveries").over(Window.partitionBy("year", "month"))
    return out.select("year", "month", "percent_revenue", "deliveries",
                      (F.col("deliveries") / month_total).alias("share"),
                      cents(F.col("_payout"), "decimal(20,2)").alias("payout"), "on_minimum")


def delivery_lead_time_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and 90th-percentile minutes from order placement to delivery, by weekday and hour."""
    fact = delivery_fact(spark, source_dir, extra=("order_ts_text",))
    rows = (fact.withColumn("order_ts", F.col("order_ts_text").try_cast("timestamp_ntz"))
            .where(F.col("order_ts").isNotNull() & (F.col("order_ts") <= F.col("delivery_ts")))
            .select(F.dayofweek("order_ts").alias("_dow"), F.hour("order_ts").alias("hour"),
                    minutes_between(F.col("delivery_ts"), F.col("order_ts")).alias("minutes"))
            .withColumn("weekday", ((F.col("_dow") + 5) % 7 + 1)).drop("_dow"))
    stats = rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("deliveries"),
                                                F.avg("minutes").alias("avg_minutes"))
    p90 = exact_percentile_disc(rows, ["weekday", "hour"], "minutes", "0.9",
                                F.floor(F.col("_v")), "p90_minutes")
    return stats.join(p90, ["weekday", "hour"]).select("weekday", "hour", "deliveries", "avg_minutes",
                                                       "p90_minutes")


def sampled_delivery_audit(spark: SparkSession, source_dir: str, seed: int = 42,
                           per_ten_thousand: int = 100) -> DataFrame:
    """A reproducible 1% sample of the delivery fact.

    Membership is a hash of the seed and the delivery id, so it does not
    depend on partitioning, task retries or cluster layout.
    """
    fact = delivery_fact(spark, source_dir)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("delivery_id")), F.lit(10_000))
    return (fact.where(bucket < per_ten_thousand)
            .select("delivery_id", "delivery_ts", "courier_id", "rate", "sum", "tip_sum"))


def ledger_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, compare the ledger's counts and totals with those of the delivery fact."""
    inputs = Inputs.load(spark, source_dir)
    fact = first_passing(inputs.checked())
    ledger = monthly_ledger(price_deliveries(fact, tariff(spark)),
                            feed_versions(inputs.couriers, "courier_id", "courier_name"))
    f = (fact.groupBy(F.year("delivery_ts").alias("settlement_year"),
                      F.month("delivery_ts").alias("settlement_month"))
         .agg(F.count(F.lit(1)).alias("fact_count"), F.sum("sum").cast("decimal(20,2)").alias("fact_sum"),
              F.sum("tip_sum").cast("decimal(20,2)").alias("fact_tips")))
    lg = (ledger.groupBy("settlement_year", "settlement_month")
          .agg(F.sum("orders_count").cast("bigint").alias("ledger_count"),
               F.sum("orders_total_sum").cast("decimal(20,2)").alias("ledger_sum"),
               F.sum("courier_tips_sum").cast("decimal(20,2)").alias("ledger_tips")))
    out = f.join(lg, ["settlement_year", "settlement_month"], "full")
    matches = (F.col("fact_count").eqNullSafe(F.col("ledger_count")) & F.col("fact_sum").eqNullSafe(F.col("ledger_sum"))
               & F.col("fact_tips").eqNullSafe(F.col("ledger_tips")))
    return out.select("settlement_year", "settlement_month", "fact_count", "ledger_count", "fact_sum",
                      "ledger_sum", "fact_tips", "ledger_tips", matches.alias("matches"))


# --- orders ---------------------------------------------------------------------------------

def latest_orders(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each order's valid document with the greatest update time (ties: greatest bonus grant).

    Only these columns travel with the comparison.
    """
    needed = dict.fromkeys(["object_id", "update_ts", "bonus_grant", *columns])
    return last_per_key(valid(order_documents(docs)).select(*needed), ["object_id"], ["update_ts", "bonus_grant"])


def closed_orders(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    orders = latest_orders(read_raw(spark, source_dir, "order_docs"), "final_status", *columns)
    return orders.where(F.col("final_status") == "CLOSED")


def restaurant_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and month: closed orders, revenue, payments, bonus spending and customers."""
    orders = closed_orders(spark, source_dir, "restaurant_id", "order_date", "cost", "payment", "bonus_payment",
                           "user_id").where(F.col("restaurant_id").isNotNull())
    return (orders.groupBy("restaurant_id", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("cost").cast("decimal(20,2)").alias("revenue"),
                 F.sum("payment").cast("decimal(20,2)").alias("paid"),
                 F.sum("bonus_payment").cast("decimal(20,2)").alias("bonus_paid"),
                 F.count_distinct("user_id").alias("customers")))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date and status, how many orders reached that status (zeros included)."""
    orders = latest_orders(read_raw(spark, source_dir, "order_docs"), "order_date", "statuses")
    statuses = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    reached = F.transform(F.col("statuses"), lambda s: s["status"])
    per_order = orders.select(F.to_date("order_date").alias("order_date"),
                              F.explode(statuses).alias("status"), reached.alias("_reached"))
    return (per_order.where(F.col("order_date").isNotNull())
            .groupBy("order_date", "status")
            .agg(F.count_if(F.coalesce(F.array_contains("_reached", F.col("status")), F.lit(False)))
                 .alias("orders")))


def _status_time(status: str):
    hits = F.filter(F.col("statuses"), lambda s: s["status"] == status)
    return F.array_min(F.transform(hits, lambda s: s["dttm"]))


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and month of opening: seconds from OPEN to CLOSED of closed orders."""
    orders = closed_orders(spark, source_dir, "restaurant_id", "statuses").where(F.col("restaurant_id").isNotNull())
    rows = (orders.select("restaurant_id", _status_time("OPEN").alias("open_ts"),
                          _status_time("CLOSED").alias("close_ts"))
            .where(F.col("open_ts").isNotNull() & F.col("close_ts").isNotNull())
            .select("restaurant_id", month_start("open_ts").alias("month"),
                    seconds_between(F.col("close_ts"), F.col("open_ts")).alias("seconds")))
    stats = rows.groupBy("restaurant_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))
    median = exact_percentile_disc(rows, ["restaurant_id", "month"], "seconds", "0.5",
                                   F.floor(F.col("_v") / 60), "median_seconds")
    return stats.join(median, ["restaurant_id", "month"]).select(
        "restaurant_id", "month", "orders", "avg_seconds", "median_seconds", "max_seconds")


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of customers by the month of their first closed order."""
    orders = (closed_orders(spark, source_dir, "user_id", "order_date").where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
              .select("user_id", month_start("order_date").alias("month")))
    active = orders.distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "user_id")
            .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort")
            .select("cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
                    "cohort_size", "active_users"))


def top_menu_items(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Each restaurant's five most ordered menu items (by quantity) over closed orders."""
    orders = closed_orders(spark, source_dir, "restaurant_id", "items").where(F.col("restaurant_id").isNotNull())
    items = (orders.select("restaurant_id", F.explode("items").alias("i"))
             .select("restaurant_id", F.col("i.id").alias("item_id"), F.col("i.name").alias("order_name"),
                     F.col("i.quantity").alias("quantity"), F.col("i.price").alias("price")))
    totals = items.groupBy("restaurant_id", "item_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("revenue"),
        F.max("order_name").alias("order_name"))
    w = Window.partitionBy("restaurant_id").orderBy(F.col("quantity").desc_nulls_last(), F.col("item_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    menus = last_per_key(valid(restaurant_documents(read_raw(spark, source_dir, "restaurant_docs")))
                         .select("object_id", "update_ts", "name", "menu"),
                         ["object_id"], ["update_ts", "name"])
    menu_names = (menus.select(F.col("object_id").alias("restaurant_id"), F.explode("menu").alias("m"))
                  .select("restaurant_id", F.col("m.id").alias("item_id"), F.col("m.name").alias("menu_name"))
                  .groupBy("restaurant_id", "item_id").agg(F.max("menu_name").alias("menu_name")))
    return (ranked.join(menu_names, ["restaurant_id", "item_id"], "left")
            .select("restaurant_id", "rank", "item_id",
                    F.coalesce("menu_name", "order_name").alias("item_name"), "quantity", "revenue"))


def ledger_correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and month, how the ledger changes when later corrections of tip and rating apply.

    The ledger is built once from each delivery's first passing record (what
    was paid) and once from its last passing record (what the source says now);
    only courier months whose reward differs are listed.
    """
    inputs = Inputs.load(spark, source_dir)
    checked = inputs.checked()
    versions = feed_versions(inputs.couriers, "courier_id", "courier_name")
    keys = ["courier_id", "settlement_year", "settlement_month"]
    paid = monthly_ledger(price_deliveries(first_passing(checked), tariff(spark)), versions)
    now = monthly_ledger(price_deliveries(last_passing(checked), tariff(spark)), versions)
    both = paid.select(*keys, "courier_name", "orders_count", F.col("rate_avg").alias("paid_rate_avg"),
                       F.col("courier_tips_sum").alias("paid_tips"), F.col("courier_reward_sum").alias("paid_reward")).join(
        now.select(*keys, F.col("courier_name").alias("_name"), F.col("orders_count").alias("_orders"),
                   F.col("rate_avg").alias("corrected_rate_avg"), F.col("courier_tips_sum").alias("corrected_tips"),
                   F.col("courier_reward_sum").alias("corrected_reward")), keys, "full")
    # A correction can move a delivery's whole month away from or to a courier.
    change = F.coalesce("corrected_reward", F.lit(0)) - F.coalesce("paid_reward", F.lit(0))
    return (both.withColumn("courier_name", F.coalesce("courier_name", "_name"))
            .withColumn("orders_count", F.coalesce("orders_count", "_orders")).drop("_name", "_orders")
            .withColumn("reward_change", change.cast("decimal(14,2)")).where("reward_change != 0"))


def restaurant_rating_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery rating, deliveries and order value per restaurant and month of delivery.

    Each delivery is tied to its order's restaurant through the order fact (any
    status row of the order names the same restaurant).
    """
    inputs = Inputs.load(spark, source_dir)
    orders = inputs.order_fact().select("order_key", "restaurant_id").distinct()
    fact = first_passing(inputs.checked())
    return (fact.join(orders, "order_key")
            .groupBy("restaurant_id", month_start("delivery_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum(F.col("rate").cast("bigint")).alias("_rates"),
                 F.sum("sum").cast("decimal(20,2)").alias("order_value"))
            .select("restaurant_id", "month", "deliveries",
                    cents(exact_mean(F.col("_rates"), F.col("deliveries")), "decimal(4,2)").alias("rate_avg"),
                    "order_value"))


# --- reference SQL (DuckDB, raw tables as views), built on the delivery fact's reference SQL ----------

def _with_fact(sql: str) -> str:
    return (sql.replace("{fact}", FACT_DELIVERIES_SQL).replace("{payout}", DELIVERY_PAYOUT_SQL)
            .replace("{ledger}", COURIER_LEDGER_SQL))


COURIER_DAILY_ACTIVITY_SQL = _with_fact("""
WITH fact AS ({fact})
SELECT courier_id, CAST(delivery_ts AS DATE) AS delivery_date, count(*) AS deliveries,
       CAST(sum(sum) AS DECIMAL(20,2)) AS order_value, CAST(sum(tip_sum) AS DECIMAL(20,2)) AS tips,
       CAST(((200 * sum(CAST(rate AS BIGINT)) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(4,2)) AS rate_avg,
       min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts
FROM fact GROUP BY ALL
""")

COURIER_SESSIONS_SQL = _with_fact("""
WITH fact AS ({fact}),
gaps AS (
  SELECT courier_id, delivery_ts, sum,
         CASE WHEN lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) IS NULL
                OR delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts)
                                 + INTERVAL 45 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM fact),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY courier_id ORDER BY delivery_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
SELECT courier_id, min(delivery_ts) AS session_start, max(delivery_ts) AS session_end, count(*) AS deliveries,
       CAST(sum(sum) AS DECIMAL(20,2)) AS order_value,
       (epoch_us(max(delivery_ts)) - epoch_us(min(delivery_ts))) / 60e6 AS minutes
FROM numbered GROUP BY courier_id, session
""")

TOP_COURIERS_MONTHLY_SQL = _with_fact("""
WITH ledger AS ({ledger})
SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, courier_id, courier_name, courier_reward_sum
FROM (SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                                   ORDER BY courier_reward_sum DESC, courier_id) AS rank FROM ledger)
WHERE rank <= 10
""")

RATING_BAND_MIX_SQL = _with_fact("""
WITH payout AS ({payout}),
banded AS (
  SELECT CAST(year(delivery_ts) AS INTEGER) AS year, CAST(month(delivery_ts) AS INTEGER) AS month,
         percent_revenue, count(*) AS deliveries, sum(payout) AS payout_total,
         count(*) FILTER (WHERE payout = min_revenue) AS on_minimum
  FROM payout WHERE percent_revenue IS NOT NULL GROUP BY ALL)
SELECT year, month, percent_revenue, deliveries,
       deliveries / sum(deliveries) OVER (PARTITION BY year, month) AS share,
       CAST(round(payout_total, 2) AS DECIMAL(20,2)) AS payout, on_minimum
FROM banded
""")

LEDGER_FACT_RECONCILIATION_SQL = _with_fact("""
WITH fact AS ({fact}), ledger AS ({ledger}),
f AS (SELECT CAST(year(delivery_ts) AS INTEGER) AS settlement_year, CAST(month(delivery_ts) AS INTEGER) AS settlement_month,
             count(*) AS fact_count, CAST(sum(sum) AS DECIMAL(20,2)) AS fact_sum,
             CAST(sum(tip_sum) AS DECIMAL(20,2)) AS fact_tips FROM fact GROUP BY ALL),
l AS (SELECT settlement_year, settlement_month, CAST(sum(orders_count) AS BIGINT) AS ledger_count,
             CAST(sum(orders_total_sum) AS DECIMAL(20,2)) AS ledger_sum,
             CAST(sum(courier_tips_sum) AS DECIMAL(20,2)) AS ledger_tips FROM ledger GROUP BY ALL)
SELECT settlement_year, settlement_month, fact_count, ledger_count, fact_sum, ledger_sum, fact_tips, ledger_tips,
       fact_count IS NOT DISTINCT FROM ledger_count AND fact_sum IS NOT DISTINCT FROM ledger_sum
       AND fact_tips IS NOT DISTINCT FROM ledger_tips AS matches
FROM f FULL JOIN l USING (settlement_year, settlement_month)
""")


def sql_date(doc: str, path: str) -> str:
    """DuckDB expression for an Extended-JSON date at ``path`` (ISO text or epoch milliseconds)."""
    wrapper = f"{doc}->'{path}'"
    return (f"CASE json_type({wrapper}, '$.\"$date\"') "
            f"WHEN 'VARCHAR' THEN TRY_CAST(replace({wrapper}->>'$.\"$date\"', 'Z', '') AS TIMESTAMP) "
            f"WHEN 'UBIGINT' THEN make_timestamp(CAST({wrapper}->>'$.\"$date\"' AS BIGINT) * 1000) "
            f"WHEN 'BIGINT' THEN make_timestamp(CAST({wrapper}->>'$.\"$date\"' AS BIGINT) * 1000) END")


def _sql_number(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(trim({doc}->>'{path}') AS DECIMAL(24,6)) END")


# Each order's latest valid version (ties: greatest bonus grant), as DuckDB SQL.
LATEST_ORDERS_SQL = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, bonus_grant DESC NULLS LAST) AS rn
    FROM (
      SELECT doc->'$._id'->>'$."$oid"' AS order_id, {sql_date('doc', '$.update_ts')} AS update_ts,
             {sql_date('doc', '$.date')} AS order_date,
             CASE WHEN json_type(doc, '$.final_status') = 'VARCHAR' THEN doc->>'$.final_status' END AS final_status,
             CASE WHEN json_type(doc->'$.restaurant.id', '$."$oid"') = 'VARCHAR'
                  THEN doc->'$.restaurant.id'->>'$."$oid"' END AS restaurant_id,
             CASE WHEN json_type(doc->'$.user.id', '$."$oid"') = 'VARCHAR' THEN doc->'$.user.id'->>'$."$oid"' END AS user_id,
             {_sql_number('doc', '$.cost')} AS cost, {_sql_number('doc', '$.payment')} AS payment,
             {_sql_number('doc', '$.bonus_payment')} AS bonus_payment, {_sql_number('doc', '$.bonus_grant')} AS bonus_grant,
             doc
      FROM order_docs
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR')
    WHERE update_ts IS NOT NULL)
  WHERE rn = 1
"""

RESTAURANT_MONTHLY_REVENUE_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL})
SELECT restaurant_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(cost) AS DECIMAL(20,2)) AS revenue, CAST(sum(payment) AS DECIMAL(20,2)) AS paid,
       CAST(sum(bonus_payment) AS DECIMAL(20,2)) AS bonus_paid, count(DISTINCT user_id) AS customers
FROM latest WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL
GROUP BY ALL
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
reached AS (
  SELECT CAST(order_date AS DATE) AS order_date,
         CASE WHEN json_type(doc, '$.statuses') = 'ARRAY'
              THEN list_transform(CAST(json_extract(doc, '$.statuses[*]') AS JSON[]),
                                  lambda s: CASE WHEN json_type(s, '$.status') = 'VARCHAR' THEN s->>'$.status' END)
         END AS statuses
  FROM latest WHERE order_date IS NOT NULL)
SELECT order_date, status, count(*) FILTER (WHERE coalesce(list_contains(statuses, status), false)) AS orders
FROM reached, (VALUES ('OPEN'), ('COOKING'), ('DELIVERING'), ('CLOSED'), ('CANCELLED')) AS s(status)
GROUP BY ALL
"""

USER_COHORT_RETENTION_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM latest WHERE final_status = 'CLOSED' AND user_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, a.month, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS active_users
FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort)
GROUP BY ALL
"""

TOP_MENU_ITEMS_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
items AS (
  SELECT restaurant_id,
         CASE WHEN json_type(i, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN i->>'$.id' END AS item_id,
         CASE WHEN json_type(i, '$.name') = 'VARCHAR' THEN i->>'$.name' END AS order_name,
         CASE WHEN json_type(i, '$.quantity') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
               AND regexp_full_match(trim(i->>'$.quantity'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(i->>'$.quantity') AS INTEGER) END AS quantity,
         {_sql_number('i', '$.price')} AS price
  FROM (SELECT restaurant_id, unnest(CAST(json_extract(doc, '$.order_items[*]') AS JSON[])) AS i
        FROM latest WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL
          AND json_type(doc, '$.order_items') = 'ARRAY')),
totals AS (
  SELECT restaurant_id, item_id, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(price * quantity) AS DECIMAL(20,2)) AS revenue, max(order_name) AS order_name
  FROM items GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC NULLS LAST, item_id) AS rank
  FROM totals),
menus AS (
  SELECT * FROM (
    SELECT doc->'$._id'->>'$."$oid"' AS restaurant_id, doc,
           row_number() OVER (PARTITION BY doc->'$._id'->>'$."$oid"'
                              ORDER BY {sql_date('doc', '$.update_ts')} DESC,
                                       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc->>'$.name' END
                                       DESC NULLS LAST) AS rn
    FROM restaurant_docs
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
      AND {sql_date('doc', '$.update_ts')} IS NOT NULL)
  WHERE rn = 1),
menu_names AS (
  SELECT restaurant_id, item_id, max(menu_name) AS menu_name FROM (
    SELECT restaurant_id,
           CASE WHEN json_type(m, '$._id."$oid"') = 'VARCHAR' THEN m->>'$._id."$oid"' END AS item_id,
           CASE WHEN json_type(m, '$.name') = 'VARCHAR' THEN m->>'$.name' END AS menu_name
    FROM (SELECT restaurant_id, unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS m
          FROM menus WHERE json_type(doc, '$.menu') = 'ARRAY'))
  GROUP BY ALL)
SELECT r.restaurant_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, coalesce(m.menu_name, r.order_name) AS item_name,
       r.quantity, r.revenue
FROM ranked r LEFT JOIN menu_names m ON m.restaurant_id = r.restaurant_id AND m.item_id = r.item_id
WHERE r.rank <= 5
"""
