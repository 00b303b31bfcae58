"""The product sales fact: what each closed order sold, and the bonus points that moved with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J
from routehouse.functions.money import cents
from routehouse.functions.timeparts import ntz
from routehouse.operators.dedup import absent_rows, last_per_key
from routehouse.operators.history import BEGINNING, close_versions, with_validity
from routehouse.operators.keys import id_month
from routehouse.operators.updates import update_from
from routehouse.plans.bonus import typed_events
from routehouse.plans.reports import closed_orders
from routehouse.session import job_folder
from routehouse.sinks import append, exists, written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import restaurant_documents, valid

SALES = ("order_id string, product_id string, order_ts timestamp_ntz, restaurant_id string, product_name string, category string, "
         "quantity bigint, amount decimal(20,2), bonus_granted decimal(20,2), bonus_spent decimal(20,2), id_month int")


def _total(amount: Column) -> Column:
    return F.sum(F.coalesce(amount, F.lit(0)))


def menu_products(docs: DataFrame) -> DataFrame:
    """Each restaurant version's products, with when the version was valid; of a repeated id the first counts."""
    versions = last_per_key(valid(restaurant_documents(docs)).select(
        F.col("object_id").alias("restaurant"), F.col("update_ts").alias("startdate"), "name", "payload", "menu"),
        ["restaurant", "startdate"], ["name", "payload"])
    products = with_validity(close_versions(versions, "restaurant"), "restaurant").select(
        "restaurant", "valid_from", "valid_to", F.posexplode("menu").alias("place", "item"))
    return (products.groupBy("restaurant", "valid_from", "valid_to", F.col("item.id").alias("product"))
            .agg(F.min_by(F.struct("item.name", "item.category"), "place").alias("item"))
            .select("restaurant", "valid_from", "valid_to", "product", F.col("item.name").alias("product_name"), "item.category"))


def bonus_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus points granted and spent on each product of an order, from the bonus system's transactions."""
    value = F.col("value")
    payments = F.try_variant_get(J.field(value, "product_payments"), "$", "array<variant>")
    rows = typed_events(spark, source_dir, "bonus_transaction").select(
        J.as_text(J.field(value, "order_id")).alias("order_id"), F.explode(payments).alias("p"))
    part = lambda name: F.try_variant_get("p", f"$.{name}", "variant")
    return (rows.select("order_id", J.as_text(part("product_id")).alias("product_id"), J.number(part("bonus_grant")).alias("granted"),
                        J.number(part("bonus_payment")).alias("spent"))
            .groupBy("order_id", "product_id").agg(cents(_total(F.col("granted")), "decimal(20,2)").alias("bonus_granted"),
                                                   cents(_total(F.col("spent")), "decimal(20,2)").alias("bonus_spent")))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per closed order and product; repeated products of an order are added up."""
    orders = closed_orders(spark, source_dir, "order_date", "restaurant_id", "items").select(
        F.col("object_id").alias("order_id"), F.col("order_date").alias("order_ts"), "restaurant_id", F.explode("items").alias("item"))
    sold = (orders.where("item.id IS NOT NULL").groupBy("order_id", F.col("item.id").alias("product_id"), "order_ts", "restaurant_id")
            .agg(_total(F.col("item.quantity")).cast("bigint").alias("quantity"),
                 cents(_total(F.col("item.price") * F.col("item.quantity")), "decimal(20,2)").alias("amount")))
    # Spark takes columns read from JSON for far smaller than they are; it would send both whole tables to every task.
    menus = menu_products(read_raw(spark, source_dir, "restaurant_docs")).hint("merge")
    points = bonus_points(spark, source_dir).hint("merge")
    at = F.coalesce("order_ts", ntz(BEGINNING))
    listed = ((F.col("restaurant_id") == F.col("restaurant")) & (F.col("product_id") == F.col("product"))
              & (F.col("valid_from") <= at) & (at < F.col("valid_to")))
    unmoved = F.lit(0).cast("decimal(20,2)")
    return (sold.join(menus, listed, "left").join(points, ["order_id", "product_id"], "left")
            .select("order_id", "product_id", "order_ts", "restaurant_id", "product_name", "category", "quantity", "amount",
                    F.coalesce("bonus_granted", unmoved).alias("bonus_granted"), F.coalesce("bonus_spent", unmoved).alias("bonus_spent")))


def load_product_sales(spark: SparkSession, path: str, sales: DataFrame) -> None:
    """Add new sales to the table at ``path`` and correct stored ones; the same sales again change nothing."""
    sales = written(sales.withColumn("id_month", id_month("order_id")), "sales")
    stored = spark.read.schema(SALES).parquet(path) if exists(spark, path) else spark.createDataFrame([], SALES)
    keys = ["order_id", "product_id"]
    append(written(absent_rows(sales, stored, keys), "new-sales"), path, ["id_month"])
    update_from(spark.read.schema(SALES).parquet(path), path, sales.drop("id_month"), keys, ["id_month"])


def fact_product_sales(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Keep the product sales table current and return it; without ``table`` it starts a new one."""
    path = table or f"{job_folder(spark, 'sales')}/product_sales"
    load_product_sales(spark, path, product_sales(spark, source_dir))
    return spark.read.schema(SALES).parquet(path).drop("id_month")
