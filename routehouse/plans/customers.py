"""The customer mart, and a copy of the deliveries that hides who they concern."""

from __future__ import annotations

import hmac
import os
import secrets
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions.text import squash
from routehouse.operators.history import current_versions
from routehouse.plans.bonus import BONUS_LATEST_BALANCE_SQL, bonus_latest_balance
from routehouse.plans.facts import PASSING_DELIVERIES_CTES, Inputs, first_passing, last_passing
from routehouse.plans.histories import user_versions
from routehouse.plans.reports import LATEST_ORDERS_SQL, latest_orders, sql_date
from routehouse.session import job_folder
from routehouse.sinks import overwrite

SECRET_VARIABLE = "DELIVERY_SHARE_SECRET"


def customer_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order and delivery figures per customer, summed per restaurant first.

    ``orders`` has one row per order, ``deliveries`` one per delivery.  The
    favourite restaurant is the one with most closed orders (ties: smallest id).
    """
    per_order = deliveries.groupBy(F.col("order_key").alias("object_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("tip_sum").alias("tips"))
    closed = F.col("final_status") == "CLOSED"
    per_restaurant = (orders.where(F.col("user_id").isNotNull()).join(per_order, "object_id", "left")
                      .groupBy("user_id", "restaurant_id")
                      .agg(F.count_if(closed).alias("closed"), F.count_if(F.col("final_status") == "CANCELLED").alias("cancelled"),
                           F.min(F.when(closed, F.col("order_date"))).alias("first"),
                           F.max(F.when(closed, F.col("order_date"))).alias("last"),
                           F.sum(F.when(closed, F.col("payment"))).alias("spent"),
                           F.sum("deliveries").alias("deliveries"), F.sum("tips").alias("tips")))
    visited = (F.col("closed") > 0) & F.col("restaurant_id").isNotNull()
    return per_restaurant.groupBy("user_id").agg(
        F.sum("closed").alias("closed_orders"), F.sum("cancelled").alias("cancelled_orders"),
        F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"), F.sum("spent").alias("spent"),
        F.min(F.when(visited, F.struct(-F.col("closed"), "restaurant_id")))["restaurant_id"].alias("favourite_restaurant_id"),
        F.sum("deliveries").alias("deliveries"), F.sum("tips").alias("tips"))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: current name, orders, spending, favourite restaurant, deliveries and bonus balance."""
    inputs = Inputs.load(spark, source_dir)
    orders = latest_orders(inputs.orders, "final_status", "user_id", "restaurant_id", "order_date", "payment")
    figures = customer_orders(orders, last_passing(inputs.checked()))
    names = current_versions(user_versions(inputs.users)).select("user_id", "user_name", "login")
    balances = (bonus_latest_balance(spark, source_dir).groupBy(F.col("order_user_id").alias("user_id"))
                .agg(F.sum("balance").cast("decimal(20,2)").alias("bonus_balance")))
    rows = names.join(figures, "user_id", "full").join(balances, "user_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    def money(name: str):
        return F.round(F.coalesce(name, F.lit(0)), 2).cast("decimal(20,2)").alias(name)

    return rows.select("user_id", "user_name", "login", count("closed_orders"), count("cancelled_orders"),
                       "first_order_at", "last_order_at", money("spent"), "favourite_restaurant_id",
                       count("deliveries"), money("tips"), "bonus_balance")


@cache
def _secret_of_this_process() -> str:
    return secrets.token_hex(32)


def share_secret() -> str:
    """The secret from ``DELIVERY_SHARE_SECRET``; without it, a random one that lasts as long as the process."""
    return os.environ.get(SECRET_VARIABLE) or _secret_of_this_process()


def tokeniser(secret: str):
    """A function of (column name, text) giving keyed tokens (HMAC-SHA-256); null stays null.

    The key travels only inside the function sent to the executors, so it
    appears in no query plan, log or table.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(purpose: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else hmac.digest(key, f"{p}\0{t}".encode(), "sha256").hex()
                          for p, t in zip(purpose, text)], dtype=object)

    return lambda purpose, text: token(F.lit(purpose), text)


def pseudonymised(deliveries: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """Deliveries with a token in place of each customer, courier and address.

    ``customers`` names each order's customer (``object_id, user_id``).
    Addresses that differ only in case or spacing share a token.
    """
    token = tokeniser(secret)
    rows = deliveries.join(customers.select(F.col("object_id").alias("order_key"), "user_id"), "order_key", "left")
    return rows.select("delivery_id", F.to_date("delivery_ts").alias("delivery_date"),
                       token("customer", F.col("user_id")).alias("customer_token"),
                       token("courier", F.col("courier_id")).alias("courier_token"),
                       token("address", squash(F.col("address"))).alias("address_token"), "rate", "sum", "tip_sum")


def pseudonymised_delivery_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the deliveries for analysts, with tokens in place of people and addresses, and read them back."""
    inputs = Inputs.load(spark, source_dir)
    share = pseudonymised(first_passing(inputs.checked()), latest_orders(inputs.orders, "user_id"), share_secret())
    path = job_folder(spark, "delivery_share")
    overwrite(share, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, raw tables as views) for the customer mart.
CUSTOMER_PROFILE_SQL = f"""{PASSING_DELIVERIES_CTES},
orders AS ({LATEST_ORDERS_SQL}),
balances AS (SELECT order_user_id AS user_id, CAST(sum(balance) AS DECIMAL(20,2)) AS bonus_balance
             FROM ({BONUS_LATEST_BALANCE_SQL}) GROUP BY ALL),
names AS (
  SELECT user_id, arg_max(user_name, (ts, user_name, login)) AS user_name, arg_max(login, (ts, user_name, login)) AS login
  FROM (SELECT doc->'$._id'->>'$."$oid"' AS user_id, doc->>'$.name' AS user_name, doc->>'$.login' AS login,
               {sql_date('doc', '$.update_ts')} AS ts
        FROM user_docs
        WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc->'$._id', '$."$oid"') = 'VARCHAR'
          AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.login') = 'VARCHAR')
  WHERE ts IS NOT NULL GROUP BY ALL),
corrected AS (
  SELECT delivery_id, order_id, tip_sum FROM passing
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, window_start DESC, page_offset DESC,
                             tip_sum DESC, rate DESC) = 1),
delivered AS (SELECT user_id, count(*) AS deliveries, sum(tip_sum) AS tips
              FROM corrected JOIN orders USING (order_id) GROUP BY ALL),
bought AS (
  SELECT user_id, count(*) FILTER (final_status = 'CLOSED') AS closed, count(*) FILTER (final_status = 'CANCELLED') AS cancelled,
         min(order_date) FILTER (final_status = 'CLOSED') AS first_at, max(order_date) FILTER (final_status = 'CLOSED') AS last_at,
         sum(payment) FILTER (final_status = 'CLOSED') AS spent
  FROM orders WHERE user_id IS NOT NULL GROUP BY ALL),
favourites AS (
  SELECT user_id, restaurant_id FROM orders
  WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY user_id, restaurant_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, restaurant_id) = 1)
SELECT coalesce(n.user_id, b.user_id) AS user_id, user_name, login, coalesce(closed, 0), coalesce(cancelled, 0), first_at, last_at,
       CAST(round(coalesce(spent, 0), 2) AS DECIMAL(20,2)), f.restaurant_id, coalesce(deliveries, 0),
       CAST(coalesce(tips, 0) AS DECIMAL(20,2)), bonus_balance
FROM names n FULL JOIN bought b ON b.user_id = n.user_id
LEFT JOIN favourites f ON f.user_id = coalesce(n.user_id, b.user_id)
LEFT JOIN delivered d ON d.user_id = coalesce(n.user_id, b.user_id)
LEFT JOIN balances a ON a.user_id = coalesce(n.user_id, b.user_id)
"""
