"""Bonus-system jobs: replication of its three tables and reports over the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.money import cents
from routehouse.functions.timeparts import month_start, seconds_between
from routehouse.operators.dedup import change_rows, high_water_mark, last_per_key
from routehouse.plans.reports import LATEST_ORDERS_SQL, latest_orders
from routehouse.session import job_folder
from routehouse.sinks import append, is_complete, read_current, replace_table
from routehouse.sources.raw import read_raw
from routehouse.sources.records import outbox_events

OUTBOX_COLUMNS = ("id", "event_ts", "event_type", "event_value")
LATE_COMMIT_SECONDS = 60
ORDER_BUCKETS = 4096


def typed_events(spark: SparkSession, source_dir: str, event_type: str) -> DataFrame:
    """Outbox events of one type whose value is a JSON object."""
    events = outbox_events(read_raw(spark, source_dir, "bonus_outbox"))
    return events.where((F.col("event_type") == event_type) & F.col("value").isNotNull())


def bonus_points_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus points granted and spent per bonus user and month, from the transactions."""
    tx = typed_events(spark, source_dir, "bonus_transaction").where(F.col("user_id").isNotNull())
    v = F.col("value")

    def amount(name: str):
        return F.coalesce(J.number(J.field(v, name), "decimal(38,12)"), F.lit(0).cast("decimal(38,12)"))

    return (tx.groupBy("user_id", month_start("event_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(amount("payment_sum")).alias("_pay"),
                 F.sum(amount("bonus_grant")).alias("_grant"), F.sum(amount("bonus_payment")).alias("_spent"))
            .select("user_id", "month", "transactions",
                    F.round("_pay", 2).cast("decimal(20,2)").alias("payment_sum"),
                    F.round("_grant", 2).cast("decimal(20,2)").alias("bonus_granted"),
                    F.round("_spent", 2).cast("decimal(20,2)").alias("bonus_spent")))


def latest_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bonus user's latest balance event: ``user_id, id, event_ts, balance``."""
    changes = (typed_events(spark, source_dir, "user_balance_change")
               .select("user_id", "id", "event_ts", J.money(J.field(F.col("value"), "balance")).alias("balance"),
                       J.number(J.field(F.col("value"), "balance")).alias("_numeric"))
               .where(F.col("user_id").isNotNull() & F.col("_numeric").isNotNull()).drop("_numeric"))
    return last_per_key(changes, ["user_id"], ["event_ts", "id"])


def bonus_latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bonus user's latest balance and when it was set (null when never set)."""
    latest = latest_balances(spark, source_dir)
    users = read_raw(spark, source_dir, "bonus_users")
    return (users.join(latest, users["id"] == latest["user_id"], "left")
            .select(users["id"].alias("user_id"), "order_user_id", "balance",
                    F.col("event_ts").alias("balance_ts")))


def bonus_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each bonus user's rank, valid from the event that set it."""
    events = (typed_events(spark, source_dir, "user_rank")
              .select("user_id", "id", "event_ts", J.integer(J.field(F.col("value"), "rank_id")).alias("rank_id"))
              .where(F.col("user_id").isNotNull() & F.col("rank_id").isNotNull()))
    starts = change_rows(events, "user_id", ["event_ts", "id"], "rank_id")
    w = Window.partitionBy("user_id").orderBy("event_ts", "id")
    versions = starts.select("user_id", F.col("event_ts").alias("valid_from"),
                             F.lead("event_ts").over(w).alias("valid_to"), "rank_id")
    ranks = read_raw(spark, source_dir, "bonus_ranks").select(F.col("id").alias("rank_id"),
                                                              F.col("name").alias("rank_name"))
    return versions.join(ranks, "rank_id", "left").select(
        "user_id", "valid_from", "valid_to", "rank_id", "rank_name")


def bonus_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, closed orders of bonus-account holders against bonus transactions."""
    holders = read_raw(spark, source_dir, "bonus_users").select(F.col("order_user_id").alias("user_id")).distinct()
    orders = (latest_orders(read_raw(spark, source_dir, "order_docs"), "final_status", "user_id", "order_date")
              .where(F.col("final_status") == "CLOSED")
              .join(holders, "user_id", "left_semi")
              .select(F.col("object_id").alias("order_id"), month_start("order_date").alias("_order_month")))
    tx = (outbox_events(read_raw(spark, source_dir, "bonus_outbox"))
          .where((F.col("event_type") == "bonus_transaction") & F.col("value").isNotNull())
          .select(J.as_text(J.field(F.col("value"), "order_id")).alias("order_id"), "event_ts")
          .where(F.col("order_id").isNotNull())
          .groupBy("order_id").agg(month_start(F.min("event_ts")).alias("_tx_month"),
                                   F.lit(True).alias("_has_tx")))
    both = orders.withColumn("_has_order", F.lit(True)).join(tx, "order_id", "full")
    month = F.coalesce(F.col("_order_month"), F.col("_tx_month"))
    has_o = F.coalesce(F.col("_has_order"), F.lit(False))
    has_t = F.coalesce(F.col("_has_tx"), F.lit(False))
    return (both.groupBy(month.alias("month"))
            .agg(F.count_if(has_o).alias("closed_orders"), F.count_if(has_t).alias("transactions"),
                 F.count_if(has_o & has_t).alias("matched"),
                 F.count_if(has_o & ~has_t).alias("orders_without_transaction"),
                 F.count_if(has_t & ~has_o).alias("transactions_without_order")))


def bonus_account_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-system users holding more than one bonus account."""
    users = read_raw(spark, source_dir, "bonus_users")
    return (users.groupBy("order_user_id")
            .agg(F.count(F.lit(1)).cast("int").alias("accounts"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"))
            .where(F.col("accounts") >= 2))


def bonus_event_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox events per day and type, with null values and the id range covered."""
    outbox = read_raw(spark, source_dir, "bonus_outbox")
    return (outbox.groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_value").isNull()).alias("null_values"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id")))


def outbox_event_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus transactions decoded into one typed row per purchased product."""
    tx = typed_events(spark, source_dir, "bonus_transaction")
    v = F.col("value")
    products = F.try_variant_get(J.field(v, "product_payments"), "$", "array<variant>")
    rows = tx.select(F.col("id").alias("event_id"), "user_id",
                     J.as_text(J.field(v, "order_id")).alias("order_id"),
                     J.as_string(J.field(v, "order_date")).try_cast("timestamp_ntz").alias("order_ts"),
                     F.posexplode(products).alias("position", "p"))
    p = F.col("p")

    def part(name: str):
        return F.try_variant_get(p, f"$.{name}", "variant")

    return rows.select("event_id", F.col("position").cast("int").alias("position"), "user_id", "order_id",
                       "order_ts", J.as_text(part("product_id")).alias("product_id"),
                       J.as_string(part("product_name")).alias("product_name"),
                       J.integer(part("quantity")).alias("quantity"),
                       J.money(part("price")).alias("price"), J.money(part("product_cost")).alias("product_cost"),
                       J.money(part("bonus_payment")).alias("bonus_payment"),
                       J.money(part("bonus_grant")).alias("bonus_grant"))


def outbox_late_commits(spark: SparkSession, source_dir: str,
                        min_lag_seconds: int = LATE_COMMIT_SECONDS) -> DataFrame:
    """Outbox rows whose time is well before that of some row with a smaller id.

    The running maximum over id order is computed in id buckets: a running
    maximum inside each bucket, plus the maximum of all earlier buckets from a
    table with one row per bucket (at most ``ORDER_BUCKETS`` rows).
    """
    outbox = read_raw(spark, source_dir, "bonus_outbox").select("id", "event_ts")
    bounds = outbox.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "id bigint, event_ts timestamp_ntz, prior_max_ts timestamp_ntz, "
                                     "lag_seconds double")
    width = max(1, (bounds["hi"] - bounds["lo"]) // ORDER_BUCKETS + 1)
    rows = outbox.withColumn("_b", F.floor((F.col("id") - F.lit(bounds["lo"])) / F.lit(width)))
    inside = Window.partitionBy("_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max("event_ts").over(inside))
    per_bucket = rows.groupBy("_b").agg(F.max("event_ts").alias("_bmax"))
    before = per_bucket.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    prior = F.greatest(F.col("_inside"), F.col("_before"))
    out = (rows.join(F.broadcast(before), "_b").withColumn("prior_max_ts", prior)
           .withColumn("lag_seconds", seconds_between(F.col("prior_max_ts"), F.col("event_ts"))))
    return out.where(F.col("lag_seconds") > min_lag_seconds).select("id", "event_ts", "prior_max_ts", "lag_seconds")


# --- replication ----------------------------------------------------------------------------

def copy_table(spark: SparkSession, source: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Replace the staging copy with the whole source table; a failed write keeps the old copy.

    ``mode="append"`` instead adds the source rows to the current copy again on
    every run, as a plain append-only copy does.
    """
    if mode == "append":
        current = read_current(spark, target)
        source = source if current is None else current.unionByName(source)
    replace_table(spark, source, target)
    return read_current(spark, target)


def replicate_increment(spark: SparkSession, source: DataFrame, target: str, audit: str,
                        key: str = "id", initial=None) -> dict:
    """Append source rows above the target's high-water mark, then log the run.

    An empty target has no mark, so nothing is skipped (a key of 0 included);
    ``initial=0`` instead starts from a mark of 0, skipping keys of 0 or less.
    Only the mark itself reaches the driver.
    """
    existing = read_current_append(spark, target)
    before = high_water_mark(existing, key, initial)
    new = source if before is None else source.where(F.col(key) > F.lit(before))
    new = new.select(*source.columns)
    append(new, target)
    after_df = spark.read.parquet(target)
    after = after_df.agg(F.max(key)).first()[0]
    copied = after_df.where(F.col(key) > F.lit(before)).count() if before is not None else after_df.count()
    runs = spark.read.parquet(audit).count() if _exists(spark, audit) else 0
    row = {"run": runs + 1, "mark_before": before, "mark_after": after, "rows_copied": copied}
    append(spark.createDataFrame([row], "run int, mark_before bigint, mark_after bigint, rows_copied bigint"), audit)
    return row


def _exists(spark: SparkSession, path: str) -> bool:
    return is_complete(spark, path)


def read_current_append(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def replicate_outbox_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two incremental runs into an empty target; the second copies nothing."""
    folder = job_folder(spark, "outbox_replication")
    source = read_raw(spark, source_dir, "bonus_outbox").select(*OUTBOX_COLUMNS)
    for _ in range(2):
        replicate_increment(spark, source, f"{folder}/events", f"{folder}/audit")
    return spark.read.parquet(f"{folder}/events").select(*OUTBOX_COLUMNS)


def outbox_replication_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of two incremental outbox runs into an empty target."""
    folder = job_folder(spark, "outbox_audit")
    source = read_raw(spark, source_dir, "bonus_outbox").select(*OUTBOX_COLUMNS)
    for _ in range(2):
        replicate_increment(spark, source, f"{folder}/events", f"{folder}/audit")
    return spark.read.parquet(f"{folder}/audit").select("run", "mark_before", "mark_after", "rows_copied")


def copy_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging copy of the bonus users after two runs (equal to the source, not doubled)."""
    target = f"{job_folder(spark, 'bonus_users_copy')}/users"
    source = read_raw(spark, source_dir, "bonus_users")
    copy_table(spark, source, target)
    return copy_table(spark, source, target).select("id", "order_user_id")


def copy_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging copy of the bonus ranks after two runs."""
    target = f"{job_folder(spark, 'bonus_ranks_copy')}/ranks"
    source = read_raw(spark, source_dir, "bonus_ranks")
    copy_table(spark, source, target)
    return copy_table(spark, source, target).select("id", "name", "bonus_percent", "min_payment_threshold")


def replication_run(spark: SparkSession, source_dir: str, folder: str) -> dict:
    """One whole bonus replication: outbox increment, then full copies of users and ranks."""
    outbox = read_raw(spark, source_dir, "bonus_outbox").select(*OUTBOX_COLUMNS)
    audit = replicate_increment(spark, outbox, f"{folder}/events", f"{folder}/audit")
    copy_table(spark, read_raw(spark, source_dir, "bonus_users"), f"{folder}/users")
    copy_table(spark, read_raw(spark, source_dir, "bonus_ranks"), f"{folder}/ranks")
    return audit


def bonus_replication_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two whole replication runs; per target its rows, distinct ids and highest id."""
    folder = job_folder(spark, "bonus_replication")
    for _ in range(2):
        replication_run(spark, source_dir, folder)
    targets = [("events", spark.read.parquet(f"{folder}/events")),
               ("users", read_current(spark, f"{folder}/users")),
               ("ranks", read_current(spark, f"{folder}/ranks"))]
    frames = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                     F.max(F.col("id").cast("bigint")).alias("max_id")).select(F.lit(name).alias("target"), "*")
              for name, df in targets]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# --- reference SQL (DuckDB, tables registered as views under their names) ----------------------

BONUS_EVENT_VOLUME_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS events,
       count(*) FILTER (WHERE event_value IS NULL) AS null_values, min(id) AS min_id, max(id) AS max_id
FROM bonus_outbox GROUP BY 1, 2
"""

BONUS_ACCOUNT_DUPLICATES_SQL = """
SELECT order_user_id, CAST(count(*) AS INTEGER) AS accounts, min(id) AS first_id, max(id) AS last_id
FROM bonus_users GROUP BY order_user_id HAVING count(*) >= 2
"""

BONUS_USERS_COPY_SQL = "SELECT id, order_user_id FROM bonus_users"

BONUS_RANKS_COPY_SQL = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks"

OUTBOX_COPY_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox"

OUTBOX_AUDIT_SQL = """
SELECT 1 AS run, CAST(NULL AS BIGINT) AS mark_before, max(id) AS mark_after, count(*) AS rows_copied
FROM bonus_outbox
UNION ALL
SELECT 2, max(id), max(id), 0 FROM bonus_outbox
"""

BONUS_REPLICATION_RUN_SQL = """
SELECT 'events' AS target, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(id) AS max_id FROM bonus_outbox
UNION ALL SELECT 'users', count(*), count(DISTINCT id), max(id) FROM bonus_users
UNION ALL SELECT 'ranks', count(*), count(DISTINCT id), max(CAST(id AS BIGINT)) FROM bonus_ranks
"""

OUTBOX_LATE_COMMITS_SQL = """
WITH w AS (
  SELECT id, event_ts,
         max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM bonus_outbox)
SELECT id, event_ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM w WHERE epoch_us(prior_max_ts) - epoch_us(event_ts) > 60000000
"""

# Outbox values that parse as JSON objects, with an integer user id (number or integer text).
OUTBOX_OBJECTS_SQL = """
  SELECT id, event_ts, event_type, event_value AS v,
         CASE WHEN json_type(event_value, '$.user_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
               AND regexp_full_match(trim(event_value->>'$.user_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(event_value->>'$.user_id') AS BIGINT) END AS user_id
  FROM bonus_outbox
  WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
"""


def outbox_amount_sql(path: str) -> str:
    return (f"CASE WHEN json_type(v, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(trim(v->>'{path}') AS DECIMAL(38,12)) END")


BONUS_POINTS_MONTHLY_SQL = f"""
WITH tx AS ({OUTBOX_OBJECTS_SQL})
SELECT user_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS transactions,
       CAST(round(sum(coalesce({outbox_amount_sql('$.payment_sum')}, 0)), 2) AS DECIMAL(20,2)) AS payment_sum,
       CAST(round(sum(coalesce({outbox_amount_sql('$.bonus_grant')}, 0)), 2) AS DECIMAL(20,2)) AS bonus_granted,
       CAST(round(sum(coalesce({outbox_amount_sql('$.bonus_payment')}, 0)), 2) AS DECIMAL(20,2)) AS bonus_spent
FROM tx WHERE event_type = 'bonus_transaction' AND user_id IS NOT NULL
GROUP BY 1, 2
"""

BONUS_LATEST_BALANCE_SQL = f"""
WITH ch AS (
  SELECT id, event_ts, user_id, {outbox_amount_sql('$.balance')} AS balance
  FROM ({OUTBOX_OBJECTS_SQL}) WHERE event_type = 'user_balance_change'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) AS rn
  FROM ch WHERE user_id IS NOT NULL AND balance IS NOT NULL)
SELECT u.id AS user_id, u.order_user_id, CAST(round(r.balance, 2) AS DECIMAL(14,2)) AS balance,
       r.event_ts AS balance_ts
FROM bonus_users u LEFT JOIN ranked r ON r.user_id = u.id AND r.rn = 1
"""

BONUS_RANK_HISTORY_SQL = f"""
WITH ev AS (
  SELECT id, event_ts, user_id,
         CASE WHEN regexp_full_match(trim(v->>'$.rank_id'), '[+-]?[0-9]+')
               AND json_type(v, '$.rank_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
              THEN TRY_CAST(trim(v->>'$.rank_id') AS INTEGER) END AS rank_id
  FROM ({OUTBOX_OBJECTS_SQL}) WHERE event_type = 'user_rank'),
seq AS (
  SELECT *, lag(rank_id) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS prev_rank,
         row_number() OVER (PARTITION BY user_id ORDER BY event_ts, id) AS rn
  FROM ev WHERE user_id IS NOT NULL AND rank_id IS NOT NULL),
starts AS (SELECT * FROM seq WHERE rn = 1 OR prev_rank <> rank_id)
SELECT s.user_id, s.event_ts AS valid_from,
       lead(s.event_ts) OVER (PARTITION BY s.user_id ORDER BY s.event_ts, s.id) AS valid_to,
       s.rank_id, r.name AS rank_name
FROM starts s LEFT JOIN bonus_ranks r ON r.id = s.rank_id
"""

OUTBOX_EVENT_DECODE_SQL = f"""
WITH tx AS (SELECT * FROM ({OUTBOX_OBJECTS_SQL}) WHERE event_type = 'bonus_transaction'
            AND json_type(v, '$.product_payments') = 'ARRAY'),
items AS (
  SELECT id, user_id, v, pos, json_extract(v, '$.product_payments[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(v, '$.product_payments') AS BIGINT))) AS pos FROM tx))
SELECT id AS event_id, CAST(pos AS INTEGER) AS position, user_id,
       CASE WHEN json_type(v, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN v->>'$.order_id' END AS order_id,
       CASE WHEN json_type(v, '$.order_date') = 'VARCHAR' THEN TRY_CAST(v->>'$.order_date' AS TIMESTAMP) END AS order_ts,
       CASE WHEN json_type(e, '$.product_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN e->>'$.product_id' END AS product_id,
       CASE WHEN json_type(e, '$.product_name') = 'VARCHAR' THEN e->>'$.product_name' END AS product_name,
       CASE WHEN regexp_full_match(trim(e->>'$.quantity'), '[+-]?[0-9]+')
             AND json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
            THEN TRY_CAST(trim(e->>'$.quantity') AS INTEGER) END AS quantity,
       CAST(round(CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                       THEN TRY_CAST(trim(e->>'$.price') AS DECIMAL(38,12)) END, 2) AS DECIMAL(14,2)) AS price,
       CAST(round(CASE WHEN json_type(e, '$.product_cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                       THEN TRY_CAST(trim(e->>'$.product_cost') AS DECIMAL(38,12)) END, 2) AS DECIMAL(14,2)) AS product_cost,
       CAST(round(CASE WHEN json_type(e, '$.bonus_payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                       THEN TRY_CAST(trim(e->>'$.bonus_payment') AS DECIMAL(38,12)) END, 2) AS DECIMAL(14,2)) AS bonus_payment,
       CAST(round(CASE WHEN json_type(e, '$.bonus_grant') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                       THEN TRY_CAST(trim(e->>'$.bonus_grant') AS DECIMAL(38,12)) END, 2) AS DECIMAL(14,2)) AS bonus_grant
FROM items
"""


def _bonus_reconciliation_sql() -> str:
    return f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
o AS (
  SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM latest
  WHERE final_status = 'CLOSED' AND user_id IN (SELECT order_user_id FROM bonus_users)),
t AS (
  SELECT order_id, CAST(date_trunc('month', min(event_ts)) AS DATE) AS tx_month FROM (
    SELECT CASE WHEN json_type(v, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN v->>'$.order_id' END AS order_id,
           event_ts
    FROM ({OUTBOX_OBJECTS_SQL}) WHERE event_type = 'bonus_transaction')
  WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(o.order_month, t.tx_month) AS month,
       count(o.order_id) AS closed_orders, count(t.order_id) AS transactions,
       count(*) FILTER (WHERE o.order_id IS NOT NULL AND t.order_id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE o.order_id IS NOT NULL AND t.order_id IS NULL) AS orders_without_transaction,
       count(*) FILTER (WHERE o.order_id IS NULL AND t.order_id IS NOT NULL) AS transactions_without_order
FROM o FULL JOIN t USING (order_id)
GROUP BY 1
"""


BONUS_ORDER_RECONCILIATION_SQL = _bonus_reconciliation_sql()


def bonus_rank_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus users whose payments entitle them to another rank than the one they hold.

    The due rank is the highest whose threshold the user's payments reach.
    """
    users = read_raw(spark, source_dir, "bonus_users").select(F.col("id").alias("user_id"))
    payments = (typed_events(spark, source_dir, "bonus_transaction").where("value IS NOT NULL")
                .groupBy("user_id").agg(F.sum(J.number(J.field(F.col("value"), "payment_sum"))).alias("paid")))
    held = bonus_rank_history(spark, source_dir).where("valid_to IS NULL").select("user_id", F.col("rank_id").cast("int").alias("current_rank_id"))
    # Each rank is due from its threshold up to the next one; of equal thresholds the rank with the greatest id counts.
    next_threshold = F.lead("min_payment_threshold").over(Window.orderBy("min_payment_threshold"))
    ranks = last_per_key(read_raw(spark, source_dir, "bonus_ranks"), ["min_payment_threshold"], ["id"]).select(
        F.col("id").cast("int").alias("due_rank_id"), F.col("name").alias("due_rank_name"), F.col("bonus_percent").alias("due_bonus_percent"),
        "min_payment_threshold", next_threshold.alias("_next"))
    due = (F.col("paid") >= F.col("min_payment_threshold")) & (F.col("_next").isNull() | (F.col("paid") < F.col("_next")))
    paid = users.join(payments, "user_id", "left").withColumn("paid", cents(F.coalesce("paid", F.lit(0)), "decimal(20,2)"))
    return (paid.join(held, "user_id", "left").join(ranks, due, "left")
            .where(~F.col("due_rank_id").eqNullSafe(F.col("current_rank_id")))
            .select("user_id", "paid", "current_rank_id", "due_rank_id", "due_rank_name", "due_bonus_percent"))


# Reference SQL (DuckDB, raw tables as views): users whose payments entitle them to another rank than they hold.
BONUS_RANK_REVIEW_SQL = """
WITH events AS (
  SELECT id, event_ts, event_type, event_value AS v FROM bonus_outbox
  WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'),
paid AS (
  SELECT u.id AS user_id,
         round(coalesce(sum(CAST(v->>'$.payment_sum' AS DECIMAL(30,6))), 0), 2)::DECIMAL(20,2) AS paid
  FROM bonus_users u LEFT JOIN events e
    ON e.event_type = 'bonus_transaction' AND TRY_CAST(v->>'$.user_id' AS BIGINT) = u.id
  GROUP BY u.id),
held AS (
  SELECT TRY_CAST(v->>'$.user_id' AS BIGINT) AS user_id, TRY_CAST(v->>'$.rank_id' AS INTEGER) AS rank_id,
         row_number() OVER (PARTITION BY TRY_CAST(v->>'$.user_id' AS BIGINT) ORDER BY event_ts DESC, id DESC) AS rn
  FROM events WHERE event_type = 'user_rank' AND TRY_CAST(v->>'$.rank_id' AS INTEGER) IS NOT NULL),
due AS (
  SELECT user_id, paid, (SELECT max({'t': min_payment_threshold, 'id': id}).id FROM bonus_ranks r
                         WHERE r.min_payment_threshold <= paid) AS rank_id FROM paid)
SELECT d.user_id, d.paid, h.rank_id AS current_rank_id, d.rank_id::INTEGER AS due_rank_id, r.name AS due_rank_name,
       r.bonus_percent AS due_bonus_percent
FROM due d LEFT JOIN held h ON h.user_id = d.user_id AND h.rn = 1 LEFT JOIN bonus_ranks r ON r.id = d.rank_id
WHERE d.rank_id IS DISTINCT FROM h.rank_id
"""
