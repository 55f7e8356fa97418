"""Monthly provider returns: typed clean rows, quarantine, reconciliation and
organisation-level statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import lenient_int, norm_code, parse_period, period_shape_ok

# Clean measure <- landing field (type 1 counts and the two decision-to-admit waits).
MEASURE_FIELDS = {
    "attendances": "att_type1",
    "over_4h": "over4h_type1",
    "waited_4_12h": "waited_4_12h",
    "waited_12h_plus": "waited_12h_plus",
    "admissions": "adm_type1",
}


def is_totals(code: Column) -> Column:
    return F.coalesce(norm_code(code) == "TOTAL", F.lit(False))


def _classified(landing: DataFrame) -> DataFrame:
    code = F.col("org_code")
    parsed = parse_period("period")
    reason = (
        F.when(is_totals(code), "totals")
        .when(code.isNull(), "missing_code")
        .when(~period_shape_ok("period"), "bad_period")
        .when(parsed.isNull(), "unknown_period")
    )
    return landing.withColumn("_period", parsed).withColumn("_reason", reason)


def clean_provider_months(landing: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed monthly rows: parsed period, code and name as given, five lenient counts.

    Repeated lines stay repeated. With ``keep_source`` the file name and line number
    of each row are kept.
    """
    c = _classified(landing).where(F.col("_reason").isNull())
    src = ["file_name", "line_no"] if keep_source else []
    return c.select(
        *src,
        F.col("_period").alias("period"),
        "org_code",
        "org_name",
        *[lenient_int(f).cast("int").alias(m) for m, f in MEASURE_FIELDS.items()],
    )


def rejected_return_rows(landing: DataFrame) -> DataFrame:
    """Every landing row that does not reach the clean table, with the first reason:
    totals, missing_code, bad_period, then unknown_period."""
    c = _classified(landing).where(F.col("_reason").isNotNull())
    return c.select("file_name", "line_no", F.col("_reason").alias("reason"), "period", "org_code")


def reconciliation(landing: DataFrame) -> DataFrame:
    """Per file and count column: detail lines' sum against the file's totals line."""
    detail = ~is_totals(F.col("org_code"))
    first_total = F.min_by(
        F.struct(*[lenient_int(c).cast("long").alias(c) for c in schemas.COUNT_FIELDS]),
        F.when(is_totals(F.col("org_code")), F.col("line_no")),
    )
    sums = landing.groupBy("file_name").agg(
        *[F.sum(F.when(detail, lenient_int(c)).otherwise(0).cast("long")).alias(f"d_{c}") for c in schemas.COUNT_FIELDS],
        first_total.alias("_t"),
        F.count_if(is_totals(F.col("org_code"))).alias("_has_total"),
    )
    rows = sums.select(
        "file_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"d_{c}").alias("detail_sum"),
                        F.when(F.col("_has_total") > 0, F.col(f"_t.{c}")).alias("total_value"),
                    )
                    for c in schemas.COUNT_FIELDS
                ]
            )
        ).alias("_m"),
    )
    return rows.select(
        "file_name",
        "_m.measure",
        "_m.detail_sum",
        "_m.total_value",
        (F.col("_m.detail_sum") - F.col("_m.total_value")).alias("difference"),
    )


def _pct_within(att: Column, over: Column) -> Column:
    return F.when(att != 0, 100.0 * (att - over) / att)


def normalised_months(months: DataFrame) -> DataFrame:
    return months.withColumn("org_code", norm_code("org_code"))


def four_hour_performance(months: DataFrame) -> DataFrame:
    """Per normalised code and period: attendances, over four hours, share within four hours."""
    g = normalised_months(months).groupBy("org_code", "period").agg(
        F.sum("attendances").cast("long").alias("attendances"), F.sum("over_4h").cast("long").alias("over_4h")
    )
    return g.withColumn("pct_within_4h", _pct_within(F.col("attendances"), F.col("over_4h")))


def performance_by_group(performance: DataFrame, groups: DataFrame) -> DataFrame:
    """Four-hour performance per peer group and period, with the codes of the organisations it covers.

    Organisations without a group form the group null.
    """
    g = performance.join(groups.select("org_code", "peer_group"), "org_code", "left").groupBy("peer_group", "period").agg(
        F.sort_array(F.collect_set("org_code")).alias("org_codes"),
        F.sum("attendances").alias("attendances"),
        F.sum("over_4h").alias("over_4h"),
    )
    return g.withColumn("pct_within_4h", _pct_within(F.col("attendances"), F.col("over_4h")))


def national_totals(months: DataFrame) -> DataFrame:
    """National monthly sums of the five counts, organisations reporting, and performance."""
    g = normalised_months(months).groupBy("period").agg(
        F.countDistinct("org_code").alias("organisations"),
        *[F.sum(m).cast("long").alias(m) for m in schemas.PROVIDER_MEASURES],
    )
    return g.withColumn("pct_within_4h", _pct_within(F.col("attendances"), F.col("over_4h")))


def league_table(performance: DataFrame, top: int = 10) -> DataFrame:
    """Per period, organisations ranked by share within four hours (ties share a rank)."""
    w = Window.partitionBy("period").orderBy(F.col("pct_within_4h").desc())
    ranked = performance.where(F.col("pct_within_4h").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("period", "org_code", "rank", "attendances", "pct_within_4h")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def year_on_year(performance: DataFrame) -> DataFrame:
    """Change in attendances against the same month a year earlier."""
    first = performance.select(F.min("period")).scalar()
    cur = performance.where(F.add_months("period", -12) >= first).alias("c")
    prior = performance.select(
        "org_code", F.add_months("period", 12).alias("period"), F.col("attendances").alias("prior_attendances")
    )
    j = cur.join(prior, ["org_code", "period"], "left")
    change = F.when(F.col("prior_attendances") != 0, 100.0 * (F.col("attendances") - F.col("prior_attendances")) / F.col("prior_attendances"))
    return j.select("org_code", "period", "attendances", "prior_attendances", change.alias("change_pct"))


def rolling_three_months(performance: DataFrame) -> DataFrame:
    """Sums over each period and the two calendar months before it."""
    w = Window.partitionBy("org_code").orderBy(_month_index(F.col("period"))).rangeBetween(-2, 0)
    out = performance.select(
        "org_code",
        "period",
        F.count(F.lit(1)).over(w).cast("int").alias("months_reported"),
        F.sum("attendances").over(w).cast("long").alias("attendances_3m"),
        F.sum("over_4h").over(w).cast("long").alias("over_4h_3m"),
    )
    return out.withColumn("pct_within_4h_3m", _pct_within(F.col("attendances_3m"), F.col("over_4h_3m")))


def name_changes(months: DataFrame) -> DataFrame:
    """Codes reported under two or more distinct names, with each name's period span."""
    m = normalised_months(months).where(F.col("org_name").isNotNull())
    per_name = m.groupBy("org_code", "org_name").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("months"),
    )
    multi = per_name.groupBy("org_code").count().where(F.col("count") >= 2).select("org_code")
    return per_name.join(multi, "org_code", "left_semi").select(
        "org_code", "org_name", "first_period", "last_period", F.col("months").cast("long")
    )


def missing_months(months: DataFrame) -> DataFrame:
    """Months between a code's first and last return without a return."""
    m = normalised_months(months).select("org_code", "period").distinct()
    span = m.groupBy("org_code").agg(F.min("period").alias("p0"), F.max("period").alias("p1"))
    every = span.select(
        "org_code", F.explode(F.sequence("p0", "p1", F.expr("INTERVAL 1 MONTH"))).alias("missing_period")
    )
    return every.join(m.withColumnRenamed("period", "missing_period"), ["org_code", "missing_period"], "left_anti")
