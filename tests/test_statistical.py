"""Queries without an exact answer: checked against exact versions or held-out quality."""

import math

from pyspark.sql import functions as F

from aeflow.operators import journey_analytics, models
from aeflow.plans import jobs


def test_audit_sample_is_reproducible_and_sized(spark, sf01):
    journeys_df = jobs.clean_journeys_frame(spark, sf01)
    n = journeys_df.count()
    a = {r["journey_key"] for r in journey_analytics.audit_sample(journeys_df, 42).collect()}
    b = {r["journey_key"] for r in journey_analytics.audit_sample(journeys_df.repartition(3), 42).collect()}
    c = {r["journey_key"] for r in journey_analytics.audit_sample(journeys_df, 43).collect()}
    assert a == b and a != c
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_approx_distinct_patients_within_five_percent(spark, sf01):
    j = jobs.clean_journeys_frame(spark, sf01)
    exact = {r["period"]: r["patients"] for r in journey_analytics.distinct_patients_monthly(j).collect()}
    approx = {r["period"]: r["patients_estimate"] for r in journey_analytics.distinct_patients_monthly_approx(j).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approx_quantiles_within_rank_error(spark, sf01):
    j = jobs.clean_journeys_frame(spark, sf01)
    approx = journey_analytics.stage_wait_quantiles_approx(j)
    values = journey_analytics.stage_values(j)
    ranks = values.join(approx, ["period", "stage"]).groupBy("period", "stage", "n", "p50", "p95").agg(
        F.count_if(F.col("value") < F.col("p50")).alias("lt50"), F.count_if(F.col("value") <= F.col("p50")).alias("le50"),
        F.count_if(F.col("value") < F.col("p95")).alias("lt95"), F.count_if(F.col("value") <= F.col("p95")).alias("le95"),
        F.count_if(F.col("value") == F.col("p50")).alias("has50"), F.count_if(F.col("value") == F.col("p95")).alias("has95"),
    )
    for r in ranks.collect():
        n = r["n"]
        assert r["has50"] > 0 and r["has95"] > 0
        assert r["lt50"] <= 0.51 * n and r["le50"] >= 0.49 * n
        assert r["lt95"] <= 0.96 * n and r["le95"] >= 0.94 * n


def test_breach_model_quality_on_held_out_quarter(spark, sf01):
    scored = jobs.breach_risk_model(spark, sf01)
    assert models.roc_auc(scored) >= 0.65
    m = scored.agg(F.avg("breach_probability").alias("p"), F.avg("breached_4h").alias("y")).first()
    assert abs(m["p"] - m["y"]) <= 0.05
    train_keys = jobs.clean_journeys_frame(spark, sf01).where(F.to_date("arrival_ts") < F.lit("2025-10-01").cast("date"))
    assert scored.join(train_keys.select("journey_key"), "journey_key").count() == 0


def test_forecast_covers_the_next_four_weeks(spark, sf01):
    f = jobs.daily_attendance_forecast(spark, sf01).orderBy("forecast_date").collect()
    assert len(f) == 28
    assert all(r["lower"] <= r["forecast_arrivals"] <= r["upper"] for r in f)


def test_forecast_continues_level_trend_and_weekday(spark):
    # Five weeks from a Monday: ten arrivals a day, five more on Sundays, and one more each week.
    arrivals = F.lit(10) + F.floor(F.col("id") / 7).cast("int") + F.when(F.col("id") % 7 == 6, 5).otherwise(0)
    days = spark.range(35).select(F.date_add(F.lit("2025-01-06").cast("date"), F.col("id").cast("int")).alias("arrival_ts"), F.explode(F.sequence(F.lit(1), arrivals)))
    f = models.attendance_forecast(days, horizon=7).orderBy("forecast_date").collect()
    assert [round(r["forecast_arrivals"], 6) for r in f] == [15, 15, 15, 15, 15, 15, 20]


def test_breach_model_scores_hours_that_training_lacks(spark, tmp_path):
    row = "'k' || id journey_key, arrival_ts, id % 2 breached_4h, 5 mins_arrival_to_triage, 9 mins_triage_to_doctor, arrival_ts dta_ts, 60 mins_total"
    old = spark.range(20).selectExpr("id", "timestamp_ntz'2025-01-06 03:00:00' arrival_ts").selectExpr(*row.split(", "))
    new = spark.range(20, 22).selectExpr("id", "timestamp_ntz'2025-11-09 23:00:00' arrival_ts").selectExpr(*row.split(", "))
    assert models.breach_risk(old.union(new), str(tmp_path / "model")).count() == 2
