"""Model jobs report held-out quality and well-formed scores."""

import math

from pyspark.sql import functions as F

from routehouse.plans import models
from routehouse.sources.raw import read_raw
from routehouse.sources.records import order_documents, valid


def test_rating_model_reports_against_the_mean_baseline(spark, data_dir):
    rows = {r.model: r for r in models.rating_prediction(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == {"gradient_boosted_trees", "mean_rating"}
    assert rows["mean_rating"].rows == rows["gradient_boosted_trees"].rows > 0
    assert all(math.isfinite(r.rmse) and r.mae <= r.rmse for r in rows.values())


def test_cancellation_risks_cover_each_order_in_progress_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = models.order_cancellation_model(spark, folder).collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    versions = valid(order_documents(read_raw(spark, folder, "order_docs"))).where(F.col("final_status").isin(*models.OPEN_STATES))
    expected = {tuple(r) for r in versions.select("object_id", "update_ts", "final_status").collect()}
    assert sorted((r.order_id, r.update_ts, r.order_status) for r in rows) == sorted(expected)
    ranked = [(a.risk > b.risk) + (a.risk == b.risk) / 2 for a in rows for b in rows if a.label == 1 and b.label == 0]
    quality = {r.order_status: r for r in models.order_cancellation_quality(spark, folder).collect()}
    assert quality[None].rows == len(rows) and quality[None].auc > 0.5
    assert math.isclose(quality[None].auc, sum(ranked) / len(ranked), abs_tol=0.01)


def test_past_outcomes_count_earlier_months_only(spark):
    outcomes = spark.createDataFrame([("u", "2023-01-05", 1), ("u", "2023-01-09", 0), ("u", "2023-03-01", 1), ("v", "2023-01-01", 0)],
                                     "user_id string, ended string, label int").withColumn("ended", F.col("ended").cast("timestamp_ntz"))
    rows = spark.createDataFrame([("u", "2023-01-31"), ("u", "2023-02-01"), ("u", "2023-03-31"), ("u", "2023-06-01"), (None, "2023-06-01")],
                                 "user_id string, update_ts string").withColumn("update_ts", F.col("update_ts").cast("timestamp_ntz"))
    found = {(r.user_id, str(r.update_ts)[:10]): (round(math.expm1(r.user_id_orders)), r.user_id_rate)
             for r in models.with_past_outcomes(rows, outcomes, "user_id").collect()}
    assert found == {("u", "2023-01-31"): (0, 0.5), ("u", "2023-02-01"): (2, 0.5), ("u", "2023-03-31"): (2, 0.5),
                     ("u", "2023-06-01"): (3, 0.6), (None, "2023-06-01"): (0, 0.5)}


def test_forecast_covers_the_next_week(spark, data_dir):
    rows = models.courier_demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 7 * 24
    assert len({r.hour_start for r in rows}) == 168
    assert all(r.forecast_deliveries >= 0 and math.isfinite(r.backtest_mae) for r in rows)
