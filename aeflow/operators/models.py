"""Learned and statistical models: breach risk, attendance forecast, provider peer groups.

All training and scoring runs on Spark (MLlib estimators over DataFrames); only
fitted coefficients and cluster centres live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions import lenient_int, norm_code

SCORE_FROM = dt.date(2025, 10, 1)

# Indicator columns of the arrival hour and weekday (Monday 0); the first of each is the
# baseline. They are fixed, so an hour that training lacks can still be scored.
HOURS = {f"hour_{h}": h for h in range(1, 24)}
WEEKDAYS = {f"weekday_{d}": d for d in range(1, 7)}

# What the breach model reads of the clean journeys.
BREACH_COLUMNS = ["journey_key", "arrival_ts", "dta_ts", "mins_arrival_to_triage", "mins_triage_to_doctor", "mins_total", "breached_4h"]


def breach_features(journeys: DataFrame) -> DataFrame:
    """Facts known by the decision point: arrival hour and ISO weekday, the first two
    stage waits (missing values flagged and zeroed) and whether admission was decided."""
    t, d = F.col("mins_arrival_to_triage"), F.col("mins_triage_to_doctor")
    return journeys.select(
        "journey_key",
        "arrival_ts",
        F.col("breached_4h").cast("double").alias("label"),
        "breached_4h",
        *[(F.hour("arrival_ts") == h).cast("double").alias(name) for name, h in HOURS.items()],
        *[(F.weekday("arrival_ts") == d).cast("double").alias(name) for name, d in WEEKDAYS.items()],
        F.coalesce(t, F.lit(0)).cast("double").alias("triage_mins"),
        t.isNull().cast("double").alias("triage_missing"),
        F.coalesce(d, F.lit(0)).cast("double").alias("doctor_mins"),
        d.isNull().cast("double").alias("doctor_missing"),
        F.col("dta_ts").isNotNull().cast("double").alias("decided"),
    )


def breach_pipeline() -> Pipeline:
    assemble = VectorAssembler(
        inputCols=[*HOURS, *WEEKDAYS, "triage_mins", "triage_missing", "doctor_mins", "doctor_missing", "decided"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assemble, lr])


def breach_risk(journeys: DataFrame, model_path: str, score_from: dt.date = SCORE_FROM) -> DataFrame:
    """Fit on completed journeys arriving before ``score_from``; score those on or after.

    The fitted pipeline is stored at ``model_path``; no scored journey is seen in training.
    """
    done = breach_features(journeys.where(F.col("mins_total").isNotNull()))
    cut = F.lit(score_from).cast("date")
    train = done.where(F.to_date("arrival_ts") < cut)
    score = done.where(F.to_date("arrival_ts") >= cut)
    model = breach_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(score)
    return scored.select(
        "journey_key", vector_to_array("probability")[1].alias("breach_probability"), F.col("breached_4h").cast("int")
    )


def roc_auc(scored: DataFrame, score: str = "breach_probability", label: str = "breached_4h") -> float:
    """Area under the ROC curve, computed by MLlib's distributed evaluator."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def daily_arrivals(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(F.count(F.lit(1)).alias("arrivals"))


def attendance_forecast(journeys: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast of daily arrivals for the ``horizon`` days after the data.

    A level for each weekday and one linear trend are fitted by least squares on every day
    of the history; days without arrivals count as zero. The interval is two residual
    standard deviations, and nothing falls below zero. A weekday that the history lacks
    has no forecast.
    """
    spark = journeys.sparkSession
    weekday = lambda c: (F.weekday(c) + 1).cast("int").alias("day_of_week")
    daily = daily_arrivals(journeys)
    first, last = (daily.select(f("arrival_date")).scalar() for f in (F.min, F.max))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("arrival_date")).join(daily, "arrival_date", "left")
    days = days.select(F.unix_date("arrival_date").alias("day"), weekday("arrival_date"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"))
    levels = days.groupBy("day_of_week").agg(F.avg("arrivals").alias("level"), F.avg("day").alias("middle"))
    # With each weekday's means taken off, the slope is that of the joint fit.
    rest = days.join(levels, "day_of_week").select((F.col("arrivals") - F.col("level")).alias("y"), (F.col("day") - F.col("middle")).alias("x"))
    fit = rest.agg(F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"), F.var_samp("y").alias("all"), F.regr_r2("y", "x").alias("r2"))
    fit = fit.select("slope", F.coalesce(F.sqrt(F.greatest(F.lit(0.0), F.col("all") * (1 - F.coalesce("r2", F.lit(0.0))))), F.lit(0.0)).alias("sd"))
    future = spark.range(1).select(F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_date"))
    out = future.select("forecast_date", weekday("forecast_date")).join(levels, "day_of_week").join(F.broadcast(fit))
    forecast = F.col("level") + F.col("slope") * (F.unix_date("forecast_date") - F.col("middle"))
    at_least_zero = lambda c: F.greatest(F.lit(0.0), c)
    return out.select(
        "forecast_date",
        "day_of_week",
        at_least_zero(forecast).alias("forecast_arrivals"),
        at_least_zero(forecast - 2 * F.col("sd")).alias("lower"),
        at_least_zero(forecast + 2 * F.col("sd")).alias("upper"),
    )


def provider_profiles(landing: DataFrame, clean_periods: DataFrame) -> DataFrame:
    """Per organisation: total attendances, share of type 1 and four-hour performance,
    over the landing rows that reached the clean table."""
    rows = landing.join(clean_periods, ["file_name", "line_no"], "left_semi")
    g = rows.groupBy(norm_code("org_code").alias("org_code")).agg(
        F.sum(lenient_int("att_type1")).alias("t1"),
        F.sum(lenient_int("att_type2") + lenient_int("att_other")).alias("t_other"),
        F.sum(lenient_int("over4h_type1") + lenient_int("over4h_type2") + lenient_int("over4h_other")).alias("over"),
    )
    total = F.col("t1") + F.col("t_other")
    return g.select(
        "org_code",
        total.cast("long").alias("attendances"),
        F.when(total > 0, F.col("t1") / total).otherwise(0.0).alias("type1_share"),
        F.when(total > 0, 100.0 * (total - F.col("over")) / total).otherwise(0.0).alias("pct_within_4h"),
    )


def peer_groups(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means on standardised (log size, type 1 share, four-hour performance)."""
    feats = profiles.withColumn("log_size", F.log1p("attendances"))
    assemble = VectorAssembler(inputCols=["log_size", "type1_share", "pct_within_4h"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="peer_group")
    model = Pipeline(stages=[assemble, scale, km]).fit(feats)
    out = model.transform(feats)
    return out.select("org_code", F.col("peer_group").cast("int"), "attendances", "type1_share", "pct_within_4h")
