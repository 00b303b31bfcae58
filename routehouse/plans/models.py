"""Models trained with Spark ML on warehouse data, each judged on held-out rows.

Splits are a hash of the row's id, so they are the same on any cluster layout
and every run.  Per-key statistics used as features come from the training rows
(a courier's mean rating) or from earlier months (how a restaurant's orders ended).
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.functions.timeparts import hour_start, minutes_between, month_start, ntz
from routehouse.operators.dedup import last_per_key
from routehouse.operators.history import asof_join, close_versions
from routehouse.plans.reports import delivery_fact, latest_orders
from routehouse.sinks import written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, restaurant_documents, user_documents, valid

SEED = 17
TEST_SHARE_PERCENT = 20
HALF_LIFE_WEEKS = 4


def is_test(key: str) -> Column:
    """Held-out membership by a hash of the key (about 20% of rows)."""
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(100)) < TEST_SHARE_PERCENT


def _iso_weekday(ts: Column) -> Column:
    return (F.dayofweek(ts) + 5) % 7 + 1


# --- rating --------------------------------------------------------------------------------------

def rating_features(fact: DataFrame) -> DataFrame:
    order_ts = F.col("order_ts_text").try_cast("timestamp_ntz")
    return fact.select(
        "delivery_id", "courier_id", F.col("rate").cast("double").alias("label"),
        F.hour("delivery_ts").cast("double").alias("hour"), _iso_weekday(F.col("delivery_ts")).cast("double").alias("weekday"),
        F.coalesce(minutes_between(F.col("delivery_ts"), order_ts), F.lit(-1.0)).alias("lead_minutes"),
        F.col("sum").cast("double").alias("order_value"), F.col("tip_sum").cast("double").alias("tip"),
        is_test("delivery_id").alias("test"))


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a delivery's rating; report held-out RMSE and MAE next to a mean-rating baseline.

    The baseline row shows whether the features carry any signal beyond the average rating.
    """
    rows = rating_features(delivery_fact(spark, source_dir, extra=("order_ts_text",))).checkpoint()
    train, test = rows.where(~F.col("test")), rows.where(F.col("test"))
    courier_mean = train.groupBy("courier_id").agg(F.avg("label").alias("courier_mean"))
    overall = train.agg(F.avg("label")).first()[0] or 0.0

    def with_courier(df: DataFrame) -> DataFrame:
        return df.join(courier_mean, "courier_id", "left").withColumn(
            "courier_mean", F.coalesce("courier_mean", F.lit(overall)))

    cols = ["hour", "weekday", "lead_minutes", "order_value", "tip", "courier_mean"]
    assemble = VectorAssembler(inputCols=cols, outputCol="features")
    # Shallow, slowly learning trees with a minimum leaf size: ratings are noisy, and deeper models overfit.
    model = GBTRegressor(maxIter=20, maxDepth=3, stepSize=0.05, minInstancesPerNode=20,
                         seed=SEED).fit(assemble.transform(with_courier(train)))
    scored = model.transform(assemble.transform(with_courier(test)))

    def errors(df: DataFrame, prediction: Column, name: str) -> DataFrame:
        err = prediction - F.col("label")
        return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.avg(F.abs(err)).alias("mae")).select(F.lit(name).alias("model"), F.lit("test").alias("split"),
                                                             "rows", "rmse", "mae")

    return errors(scored, F.col("prediction"), "gradient_boosted_trees").unionByName(
        errors(scored, F.lit(overall), "mean_rating"))


# --- cancellation --------------------------------------------------------------------------------

OPEN_STATES = ("OPEN", "COOKING", "DELIVERING")
FOLDS = 3
ORDER_FEATURES = ["cost", "payment", "bonus_payment", "items", "quantity", "stage", "hour", "weekday", "age_minutes", "is_open",
                  "is_cooking", "account_days", "menu_size", "user_id_orders", "user_id_rate", "restaurant_id_orders", "restaurant_id_rate"]


def order_features(versions: DataFrame) -> DataFrame:
    """What each order version says about itself."""
    items = F.coalesce(F.size("items"), F.lit(0))
    quantity = F.aggregate(F.coalesce(F.col("items"), F.array()), F.lit(0),
                           lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0)))
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    return versions.select(
        F.col("object_id").alias("order_id"), "update_ts", F.col("final_status").alias("order_status"), "user_id", "restaurant_id",
        number("cost"), number("payment"), number("bonus_payment"), items.cast("double").alias("items"), quantity.cast("double").alias("quantity"),
        F.coalesce(F.size("statuses"), F.lit(0)).cast("double").alias("stage"),
        F.coalesce(F.hour("order_date"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(_iso_weekday(F.col("order_date")), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(minutes_between(F.col("update_ts"), F.col("order_date")), F.lit(0.0)).alias("age_minutes"),
        (F.col("final_status") == "OPEN").cast("double").alias("is_open"), (F.col("final_status") == "COOKING").cast("double").alias("is_cooking"))


def with_past_outcomes(rows: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """Add how many orders of ``key`` had ended, and what share was cancelled, before the month of each row.

    ``outcomes`` has the key, the time an order ended and ``label``.  Whole months
    are added up, so a key with a large share of all orders has a few rows only.
    """
    monthly = (outcomes.groupBy(F.col(key).alias("_key"), month_start("ended").alias("_from"))
               .agg(F.count("label").alias("_n"), F.sum("label").alias("_cancelled")))
    so_far = Window.partitionBy("_key").orderBy("_from")
    known = (monthly.select("_key", "_from", F.lead("_from").over(so_far).alias("_to"), F.sum("_n").over(so_far).alias("_orders"),
                            F.sum("_cancelled").over(so_far).alias("_lost")))
    month = month_start("update_ts")
    during = (F.col(key) == F.col("_key")) & (F.col("_from") < month) & (F.col("_to").isNull() | (F.col("_to") >= month))
    orders, lost = (F.coalesce(c, F.lit(0)) for c in ("_orders", "_lost"))
    return (rows.join(known, during, "left").withColumn(f"{key}_orders", F.log1p(orders.cast("double")))
            .withColumn(f"{key}_rate", (lost + 1) / (orders + 2)).drop("_key", "_from", "_to", "_orders", "_lost"))


def orders_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order, update and open state, with its features and ``label``: 1 cancelled, 0 closed, null unknown.

    Features rest on what was known at the update: the order itself, its
    customer's account, the restaurant's menu, and how earlier orders of both ended.
    """
    docs = read_raw(spark, source_dir, "order_docs")
    versions = valid(order_documents(docs)).where(F.col("final_status").isin(*OPEN_STATES)).drop("obj", "reason")
    # Of documents with one key, the one with the greatest bonus and text speaks for all.
    versions = last_per_key(versions.select("object_id", "update_ts", "final_status", "bonus_grant", "payload", "user_id", "restaurant_id",
                                            "cost", "payment", "bonus_payment", "items", "statuses", "order_date"),
                            ["object_id", "update_ts", "final_status"], ["bonus_grant", "payload"])
    label = F.when(F.col("final_status") == "CANCELLED", 1).when(F.col("final_status") == "CLOSED", 0)
    latest = written(latest_orders(docs, "final_status", "user_id", "restaurant_id").select(
        F.col("object_id").alias("order_id"), "user_id", "restaurant_id", F.col("update_ts").alias("ended"), label.alias("label")), "outcomes")
    rows = order_features(versions).join(latest.select("order_id", "label"), "order_id", "left")
    for key in ("user_id", "restaurant_id"):
        rows = with_past_outcomes(rows, latest.where("label IS NOT NULL"), key)
    accounts = (valid(user_documents(read_raw(spark, source_dir, "user_docs"))).groupBy(F.col("object_id").alias("user_id"))
                .agg(F.min("registration_ts").alias("_since")))
    menus = (valid(restaurant_documents(read_raw(spark, source_dir, "restaurant_docs")))
             .groupBy(F.col("object_id").alias("_restaurant"), F.col("update_ts").alias("startdate"))
             .agg(F.max(F.size("menu")).alias("menu_size")))
    menus = close_versions(menus, "_restaurant").withColumnsRenamed({"startdate": "valid_from", "enddate": "valid_to"})
    rows = asof_join(rows, "restaurant_id", "update_ts", menus, "_restaurant", [("menu_size", "menu_size")]).join(accounts, "user_id", "left")
    days = F.greatest(F.lit(0.0), minutes_between(F.col("update_ts"), F.col("_since")) / 1440)
    return written(rows.withColumn("account_days", F.coalesce(days, F.lit(0.0)))
                   .withColumn("menu_size", F.coalesce(F.col("menu_size").cast("double"), F.lit(0.0)))
                   .select("order_id", "update_ts", "order_status", "label", *ORDER_FEATURES), "orders-in-progress")


def order_cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk that each order in progress ends cancelled.

    Orders are dealt to ``FOLDS`` folds, and each is scored by a model trained on the
    other folds' finished orders, so no version of an order bears on its own risk.
    """
    rows = orders_in_progress(spark, source_dir).withColumn("_fold", F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)))
    assemble = VectorAssembler(inputCols=ORDER_FEATURES, outputCol="features")
    scored = []
    for fold in range(FOLDS):
        train, rest = rows.where((F.col("_fold") != fold) & F.col("label").isNotNull()), rows.where(F.col("_fold") == fold)
        seen = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        if len(seen) == 2:
            model = LogisticRegression(maxIter=50, regParam=0.01).fit(assemble.transform(train))
            # The model is a weighted sum, which Spark computes from the columns themselves.
            weighted = [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, ORDER_FEATURES)]
            risk = 1 / (1 + F.exp(-reduce(Column.__add__, weighted, F.lit(float(model.intercept)))))
        else:
            # With one outcome only there is nothing to tell apart; every order has the same risk.
            risk = F.lit(float(seen.get(1, 0) > 0) if seen else 0.5)
        scored.append(written(rest.select("order_id", "update_ts", "order_status", "label", risk.alias("risk")), "cancellation-risks"))
    return reduce(DataFrame.unionByName, scored)


def order_cancellation_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the risks rank finished orders: area under the ROC curve, for each state and overall (null).

    The area is null where all orders ended alike, since there is nothing to rank.
    """
    scored = order_cancellation_model(spark, source_dir).where("label IS NOT NULL")
    counts = {r.order_status: r for r in scored.rollup("order_status").agg(F.count("*").alias("rows"), F.sum("label").alias("cancelled")).collect()}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", metricName="areaUnderROC")
    out = []
    for status, found in counts.items():
        part = scored if status is None else scored.where(F.col("order_status") == status)
        auc = evaluator.evaluate(part) if 0 < (found.cancelled or 0) < found.rows else None
        out.append((status, found.rows, found.cancelled or 0, auc))
    return spark.createDataFrame(out, "order_status string, rows bigint, cancelled bigint, auc double")


# --- demand ---------------------------------------------------------------------------------------

def hourly_counts(fact: DataFrame) -> DataFrame:
    """Deliveries per hour, with zero for hours in the span that had none."""
    counts = fact.groupBy(hour_start(F.col("delivery_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(counts, "hour_start", "left").select(
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), F.coalesce("deliveries", F.lit(0)).alias("deliveries"))


def seasonal_profile(hours: DataFrame, end_exclusive, half_life: int) -> DataFrame:
    """Mean deliveries per (weekday, hour) over all weeks before ``end_exclusive``.

    A week counts half as much as one ``half_life`` weeks later.
    """
    age = F.floor(F.datediff(F.lit(end_exclusive.date()), F.to_date("hour_start")) / 7)
    weight = F.pow(F.lit(0.5), age / half_life)
    return (hours.where(F.col("hour_start") < ntz(end_exclusive))
            .groupBy(_iso_weekday(F.col("hour_start")).alias("weekday"), F.hour("hour_start").alias("hour"))
            .agg((F.sum(weight * F.col("deliveries")) / F.sum(weight)).alias("forecast_deliveries")))


def courier_demand_forecast(spark: SparkSession, source_dir: str, half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """Expected deliveries for every hour of the week after the data ends.

    The forecast is the mean of the same weekday and hour over all weeks, recent
    ones counting more.  ``backtest_mae`` is the mean absolute error of the same
    method predicting the last observed week from the weeks before it.
    """
    hours = hourly_counts(delivery_fact(spark, source_dir)).checkpoint()
    last = hours.agg(F.max("hour_start")).first()[0]
    end = datetime(last.year, last.month, last.day) + timedelta(days=1)
    profile = seasonal_profile(hours, end, half_life)
    held_out_start = end - timedelta(weeks=1)
    back = seasonal_profile(hours, held_out_start, half_life)
    actual = hours.where(F.col("hour_start") >= ntz(held_out_start)).select(
        _iso_weekday(F.col("hour_start")).alias("weekday"), F.hour("hour_start").alias("hour"), "deliveries")
    mae = (actual.join(back, ["weekday", "hour"], "left")
           .agg(F.avg(F.abs(F.col("deliveries") - F.coalesce("forecast_deliveries", F.lit(0.0))))).first()[0])
    future = spark.range(7 * 24).select(
        F.timestamp_add("HOUR", F.col("id"), ntz(end)).alias("hour_start"))
    return (future.withColumn("weekday", _iso_weekday(F.col("hour_start"))).withColumn("hour", F.hour("hour_start"))
            .join(profile, ["weekday", "hour"], "left")
            .select("hour_start", "weekday", "hour",
                    F.coalesce("forecast_deliveries", F.lit(0.0)).alias("forecast_deliveries"),
                    F.lit(mae).cast("double").alias("backtest_mae")))
