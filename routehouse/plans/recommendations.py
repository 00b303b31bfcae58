"""Restaurants that a customer may want to try next.

The model counts moves: which restaurant customers tried next after a given one.
So the work grows with the orders, not with the pairs of restaurants that a
customer knows.  Where few moves were seen, a restaurant's popularity decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.operators.dedup import last_per_key
from routehouse.operators.keys import assign_ids
from routehouse.sinks import written
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, valid

SUGGESTIONS = 5
# Popularity counts as much as this many moves from a restaurant.
POPULARITY_WEIGHT = 50.0
POPULARITY_ALONE = 1e12


def restaurants_tried(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id``, ``restaurant_id`` and ``first_order``: when the customer first had a closed order there."""
    docs = valid(order_documents(read_raw(spark, source_dir, "order_docs"))).select(
        "object_id", "update_ts", "bonus_grant", "final_status", "user_id", "restaurant_id", "order_date")
    orders = last_per_key(docs, ["object_id"], ["update_ts", "bonus_grant"])
    orders = orders.where("final_status = 'CLOSED' AND user_id IS NOT NULL AND restaurant_id IS NOT NULL")
    return written(orders.groupBy("user_id", "restaurant_id").agg(F.min(F.coalesce("order_date", "update_ts")).alias("first_order")), "tried")


def recommend(tried: DataFrame, suggestions: int = SUGGESTIONS, popularity_weight: float = POPULARITY_WEIGHT) -> DataFrame:
    """Up to ``suggestions`` restaurants for each customer that the customer hasn't tried.

    Every restaurant has a list of what to try after it, as long as its customers
    need: a customer who knows n restaurants finds enough others among the first
    n + ``suggestions``.  Customers take the list of the restaurant they tried last.
    """
    order = Window.partitionBy("user_id").orderBy("first_order", "restaurant_id")
    steps = tried.select("user_id", "restaurant_id", F.lag("restaurant_id").over(order).alias("after"),
                         F.lead("restaurant_id").over(order).isNull().alias("newest"), F.row_number().over(order).alias("known"))
    steps = written(steps, "steps")
    moves = steps.where("after IS NOT NULL").groupBy("after", "restaurant_id").agg(F.count("*").alias("moves"))
    popular = assign_ids(tried.groupBy("restaurant_id").agg(F.count("*").alias("customers")),
                         [F.desc("customers"), "restaurant_id"], id_col="place")
    popular = popular.withColumn("share", F.col("customers") / F.lit(tried.count()))
    last = steps.where("newest").select("user_id", F.col("restaurant_id").alias("after"), (F.col("known") + suggestions).alias("depth"))
    depths = last.groupBy("after").agg(F.max("depth").alias("depth"))
    # The first places of a list go to restaurants that customers moved to and to the most popular ones.
    common = depths.select("after", F.explode(F.sequence(F.lit(1), "depth")).alias("place")).join(popular, "place")
    listed = common.select("after", "restaurant_id", F.lit(0).cast("long").alias("moves")).unionByName(moves)
    listed = listed.groupBy("after", "restaurant_id").agg(F.sum("moves").alias("moves"))
    totals = moves.groupBy("after").agg(F.sum("moves").alias("total"))
    scored = (listed.join(depths, "after").join(totals, "after", "left").join(popular.select("restaurant_id", "share"), "restaurant_id")
              .withColumn("score", (F.col("moves") + popularity_weight * F.col("share")) / (F.coalesce("total", F.lit(0)) + popularity_weight)))
    best = Window.partitionBy("after").orderBy(F.desc("score"), "restaurant_id")
    lists = written(scored.withColumn("place", F.row_number().over(best)).where("place <= depth")
                    .select("after", "place", "restaurant_id", "score"), "lists")
    found = (last.select("user_id", "after", F.explode(F.sequence(F.lit(1), "depth")).alias("place")).join(lists, ["after", "place"])
             .join(tried, ["user_id", "restaurant_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return found.withColumn("rank", rank).where(F.col("rank") <= suggestions).select("user_id", "rank", "restaurant_id", "score")


def restaurant_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five restaurants for each customer that they haven't ordered from, best first."""
    return recommend(restaurants_tried(spark, source_dir))


def restaurant_recommendation_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the suggestions hold a restaurant that was hidden from the model.

    Hidden is what each customer of two or more restaurants tried last.  ``moves``
    is the model, ``popularity`` suggests the most popular untried restaurants, and
    ``chance`` is the share that a random draw of as many untried ones would find.
    """
    tried = restaurants_tried(spark, source_dir)
    order = Window.partitionBy("user_id").orderBy(F.desc("first_order"), F.desc("restaurant_id"))
    marked = tried.select("*", F.row_number().over(order).alias("_back"), F.count("*").over(Window.partitionBy("user_id")).alias("_known"))
    marked = written(marked.withColumn("_hidden", F.expr("_back = 1 AND _known > 1")), "hidden")
    seen, hidden = marked.where("NOT _hidden").select(*tried.columns), marked.where("_hidden")
    restaurants = seen.select("restaurant_id").distinct().count()
    chance = F.least(F.lit(1.0), SUGGESTIONS / F.greatest(F.lit(1), restaurants - F.col("_known") + 1))
    out = hidden.select(F.lit("chance").alias("method"), chance.alias("found"))
    for method, weight in (("moves", POPULARITY_WEIGHT), ("popularity", POPULARITY_ALONE)):
        rows = hidden.join(recommend(seen, popularity_weight=weight), ["user_id", "restaurant_id"], "left")
        out = out.unionByName(rows.select(F.lit(method).alias("method"), F.col("rank").isNotNull().cast("double").alias("found")))
    return out.groupBy("method").agg(F.count("*").alias("customers"), F.avg("found").alias("found_share"))
