"""Courier payouts and the monthly courier ledger, in exact decimals.

Each delivery is priced from its own rating: the larger of a share of the
order value and a minimum, by rating band.  The ledger sums per courier and
settlement month (from the delivery time); every measure is computed exactly
and rounded once, half away from zero, to two places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.money import cents, dec, exact_mean, larger
from routehouse.operators.bands import band_join
from routehouse.operators.history import current_versions
from routehouse.plans.facts import FACT_DELIVERIES_SQL, Inputs, first_passing
from routehouse.plans.histories import feed_versions
from routehouse.session import job_folder
from routehouse.sinks import overwrite_partitions

# Courier payout bands: id, minimum payout per delivery, lowest rating (inclusive),
# highest rating (exclusive), share of the order value in percent.
PAYOUT_BANDS = (
    (2, "100.00", "0.00", "4.00", "5.00"),
    (3, "150.00", "4.00", "4.50", "7.00"),
    (4, "175.00", "4.50", "4.90", "8.00"),
    (5, "200.00", "4.90", "100.00", "10.00"),
)

LEDGER_COLUMNS = ("courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum")

PROCESSING_FEE = "0.25"
TIP_SHARE = "0.95"


def tariff(spark: SparkSession) -> DataFrame:
    """The four payout bands as a table (``couriers_ratings_revenue``)."""
    money = "decimal(14,2)"
    rows = [(i, Decimal(mn), Decimal(lo), Decimal(hi), Decimal(pct)) for i, mn, lo, hi, pct in PAYOUT_BANDS]
    schema = (f"id int, min_revenue {money}, min_rating {money}, max_rating {money}, "
              f"percent_revenue {money}")
    return spark.createDataFrame(rows, schema)


def price_deliveries(fact: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the band's ``percent_revenue``/``min_revenue`` and the unrounded ``payout``."""
    joined = band_join(fact, bands.select("min_rating", "max_rating", "percent_revenue", "min_revenue"),
                       "rate", "min_rating", "max_rating")
    share = F.col("sum") * F.col("percent_revenue") * dec("0.01")
    return (joined.withColumn("payout", larger(share, F.col("min_revenue")).cast("decimal(20,4)"))
            .drop("min_rating", "max_rating"))


def delivery_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery of the fact priced for its courier."""
    fact = first_passing(Inputs.load(spark, source_dir).checked())
    return price_deliveries(fact, tariff(spark)).select(
        "delivery_id", "courier_id", "delivery_ts", "rate", "sum", "percent_revenue", "min_revenue", "payout")


# Exact additive sums behind the ledger measures, with fixed types so stored sums can be re-added.
SUM_TYPES = (("n", "bigint"), ("total", "decimal(30,2)"), ("rate_total", "bigint"),
             ("payout_total", "decimal(30,4)"), ("tips", "decimal(30,2)"))


def ledger_sums(priced: DataFrame, keys: list) -> DataFrame:
    """Exact additive sums per group; mergeable, so they can be maintained incrementally."""
    return priced.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("sum").cast("decimal(30,2)").alias("total"),
        F.sum(F.col("rate").cast("bigint")).alias("rate_total"),
        F.sum("payout").cast("decimal(30,4)").alias("payout_total"),
        F.sum("tip_sum").cast("decimal(30,2)").alias("tips"),
    )


def ledger_measures(sums: DataFrame) -> DataFrame:
    """Round the exact sums into the seven ledger measures."""
    return (sums
            .withColumn("orders_count", F.col("n").cast("int"))
            .withColumn("orders_total_sum", cents(F.col("total")))
            .withColumn("rate_avg", cents(exact_mean(F.col("rate_total"), F.col("n")), "decimal(4,2)"))
            .withColumn("order_processing_fee", cents(F.col("total") * dec(PROCESSING_FEE)))
            .withColumn("courier_order_sum", cents(F.col("payout_total")))
            .withColumn("courier_tips_sum", cents(F.col("tips")))
            .withColumn("courier_reward_sum",
                        cents(F.col("payout_total") + F.col("tips") * dec(TIP_SHARE))))


def settlement_period(priced: DataFrame) -> DataFrame:
    return (priced.withColumn("settlement_year", F.year("delivery_ts"))
            .withColumn("settlement_month", F.month("delivery_ts")))


def monthly_ledger(priced: DataFrame, courier_versions: DataFrame) -> DataFrame:
    """One row per courier and settlement month; deliveries of every version count."""
    sums = ledger_sums(settlement_period(priced), ["courier_id", "settlement_year", "settlement_month"])
    names = current_versions(courier_versions).select("courier_id", "courier_name")
    return ledger_measures(sums).join(names, "courier_id", "left").select(*LEDGER_COLUMNS)


def july_reference_ledger(priced: DataFrame, courier_versions: DataFrame, month: int = 7) -> DataFrame:
    """The legacy July ledger: open courier versions only, the month's totals pooled over all years."""
    open_versions = current_versions(courier_versions).select(
        "courier_id", "courier_name", F.col("startdate").alias("courier_version_start"))
    in_month = (settlement_period(priced).where(F.col("settlement_month") == month)
                .join(open_versions, ["courier_id", "courier_version_start"]))
    pooled = ledger_measures(ledger_sums(in_month, ["courier_id", "courier_name"]))
    years = in_month.select("courier_id", "settlement_year", "settlement_month").distinct()
    return years.join(pooled, "courier_id").select(*LEDGER_COLUMNS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int") if c in ("settlement_year", "settlement_month") else F.col(c)
                       for c in LEDGER_COLUMNS])


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ledger from raw inputs and store it, replacing each recomputed period."""
    inputs = Inputs.load(spark, source_dir)
    priced = price_deliveries(first_passing(inputs.checked()), tariff(spark))
    ledger = monthly_ledger(priced, feed_versions(inputs.couriers, "courier_id", "courier_name"))
    path = job_folder(spark, "courier_ledger")
    overwrite_partitions(ledger, path, ["settlement_year", "settlement_month"])
    return read_ledger(spark, path)


def courier_ledger_reference_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy July ledger definition: current courier versions only, Julys pooled."""
    inputs = Inputs.load(spark, source_dir)
    fact = first_passing(inputs.checked())
    priced = price_deliveries(fact, tariff(spark))
    return july_reference_ledger(priced, feed_versions(inputs.couriers, "courier_id", "courier_name"))


SUM_COLUMNS = tuple(name for name, _ in SUM_TYPES)


def refresh_names(spark: SparkSession, state: str, names: DataFrame) -> int:
    """Rewrite the months holding couriers whose current name differs from the stored one."""
    stored = spark.read.parquet(state)
    stale = (stored.join(names.withColumnRenamed("courier_name", "_current"), "courier_id")
             .where(~F.col("courier_name").eqNullSafe(F.col("_current")))
             .select("settlement_year", "settlement_month").distinct().collect())
    if not stale:
        return 0
    touched = F.lit(False)
    for year, month in stale:
        touched = touched | ((F.col("settlement_year") == year) & (F.col("settlement_month") == month))
    rows = stored.where(touched).drop("courier_name").join(names, "courier_id", "left")
    overwrite_partitions(rows.select(*LEDGER_COLUMNS, *SUM_COLUMNS).checkpoint(), state,
                         ["settlement_year", "settlement_month"])
    return len(stale)


# Reference SQL (DuckDB, raw tables as views): the payouts and the monthly ledger over the delivery fact.
# Decimal division in DuckDB yields doubles, so shares multiply by 0.01 and the mean rating is rounded
# half up in integer cents.
DELIVERY_PAYOUT_SQL = """
WITH fact AS ({fact}),
bands AS (
  SELECT * FROM (VALUES (100.00, 0.00, 4.00, 5.00), (150.00, 4.00, 4.50, 7.00), (175.00, 4.50, 4.90, 8.00),
                        (200.00, 4.90, 100.00, 10.00)) AS b(min_revenue, min_rating, max_rating, percent_revenue))
SELECT f.delivery_id, f.courier_id, f.delivery_ts, f.rate, f.sum,
       CAST(b.percent_revenue AS DECIMAL(14,2)) AS percent_revenue, CAST(b.min_revenue AS DECIMAL(14,2)) AS min_revenue,
       CAST(greatest(f.sum * CAST(b.percent_revenue AS DECIMAL(14,2)) * 0.01, CAST(b.min_revenue AS DECIMAL(14,2)))
            AS DECIMAL(20,4)) AS payout
FROM fact f LEFT JOIN bands b ON f.rate >= b.min_rating AND f.rate < b.max_rating
"""

COURIER_LEDGER_SQL = """
WITH payout AS ({payout}),
courier_recs AS (
  SELECT record->>'$._id' AS courier_id, record->>'$.name' AS courier_name, fetched_at, page_offset
  FROM courier_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR'),
current_names AS (
  SELECT courier_id, courier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY courier_id
                                 ORDER BY fetched_at DESC, page_offset DESC, courier_name DESC) AS rn
    FROM courier_recs) WHERE rn = 1),
sums AS (
  SELECT courier_id, CAST(year(delivery_ts) AS INTEGER) AS settlement_year,
         CAST(month(delivery_ts) AS INTEGER) AS settlement_month, count(*) AS n, sum(sum) AS total,
         sum(CAST(rate AS BIGINT)) AS rate_total, sum(payout) AS payout_total, sum(s.tip_sum) AS tips
  FROM payout p JOIN (SELECT delivery_id, tip_sum FROM ({fact})) s USING (delivery_id)
  GROUP BY ALL)
SELECT s.courier_id, c.courier_name, settlement_year, settlement_month, CAST(n AS INTEGER) AS orders_count,
       CAST(round(total, 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(((200 * rate_total + n) // (2 * n)) * 0.01 AS DECIMAL(4,2)) AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(payout_total, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(round(tips, 2) AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(payout_total + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM sums s LEFT JOIN current_names c USING (courier_id)
"""

DELIVERY_PAYOUT_SQL = DELIVERY_PAYOUT_SQL.replace("{fact}", FACT_DELIVERIES_SQL)
COURIER_LEDGER_SQL = COURIER_LEDGER_SQL.replace("{payout}", DELIVERY_PAYOUT_SQL).replace("{fact}", FACT_DELIVERIES_SQL)

# Reference SQL (DuckDB): the July ledger of open courier versions, Julys pooled.
JULY_REFERENCE_LEDGER_SQL = """
WITH payout AS ({payout}), fact AS ({fact}),
courier_recs AS (
  SELECT record->>'$._id' AS courier_id, record->>'$.name' AS courier_name, fetched_at, page_offset
  FROM courier_feed
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$._id') = 'VARCHAR'
    AND json_type(record, '$.name') = 'VARCHAR'),
starts AS (
  SELECT * FROM (SELECT *, lag(courier_name) OVER (PARTITION BY courier_id
                                                    ORDER BY fetched_at, page_offset, courier_name) AS prev
                 FROM courier_recs) WHERE prev IS NULL OR prev <> courier_name),
open_versions AS (
  SELECT courier_id, courier_name, fetched_at AS courier_version_start FROM (
    SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at DESC, page_offset DESC,
                                 courier_name DESC) AS rn FROM starts) WHERE rn = 1),
july AS (
  SELECT p.courier_id, o.courier_name, CAST(year(p.delivery_ts) AS INTEGER) AS settlement_year, p.rate, p.sum,
         p.payout, f.tip_sum
  FROM payout p JOIN fact f USING (delivery_id)
  JOIN open_versions o ON o.courier_id = p.courier_id AND o.courier_version_start = f.courier_version_start
  WHERE month(p.delivery_ts) = 7),
pooled AS (
  SELECT courier_id, courier_name, count(*) AS n, sum(sum) AS total, sum(CAST(rate AS BIGINT)) AS rate_total,
         sum(payout) AS payout_total, sum(tip_sum) AS tips FROM july GROUP BY ALL)
SELECT y.courier_id, p.courier_name, y.settlement_year, 7 AS settlement_month, CAST(n AS INTEGER) AS orders_count,
       CAST(round(total, 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(((200 * rate_total + n) // (2 * n)) * 0.01 AS DECIMAL(4,2)) AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(payout_total, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(round(tips, 2) AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(payout_total + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM (SELECT DISTINCT courier_id, settlement_year FROM july) y JOIN pooled p USING (courier_id)
""".replace("{payout}", DELIVERY_PAYOUT_SQL).replace("{fact}", FACT_DELIVERIES_SQL)
