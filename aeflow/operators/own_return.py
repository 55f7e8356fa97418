"""The department's own monthly return, in the layout of the national provider files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import is_reason, month_start
from aeflow.functions.periods import MONTH_NAMES
from aeflow.operators import journeys as visit_versions
from aeflow.operators.ordering import keep_first
from aeflow.sources.returns_csv import CSV_OPTIONS

COUNTS = ["att_type1", "over4h_type1", "waited_4_12h", "waited_12h_plus", "adm_type1"]


def _counted() -> dict[str, Column]:
    """Which journeys each of the five counts takes."""
    admitted = is_reason("discharge_reason", "Admitted")
    wait = F.when(admitted, F.col("mins_dta_to_ward"))
    taken = [F.lit(True), F.col("breached_4h") == 1, (wait > 240) & (wait <= 720), wait > 720, admitted]
    return dict(zip(COUNTS, taken))


def monthly_return(journeys: DataFrame) -> DataFrame:
    """One row per arrival month: period (such as ``MSitAE-APRIL-2025``) and the five counts."""
    months = journeys.groupBy(month_start("arrival_ts").alias("month")).agg(*[F.count_if(taken).alias(c) for c, taken in _counted().items()])
    name = F.element_at(F.array(*map(F.lit, MONTH_NAMES)), F.month("month"))
    return months.select(F.concat_ws("-", F.lit("MSitAE"), name, F.year("month").cast("string")).alias("period"), *COUNTS)


def write_return_files(months: DataFrame, folder: str, org_code: str, org_name: str, parent_org: str) -> None:
    """Write one CSV file per month into a new folder: header, the department's line, totals line.

    Fields other than the five counts of :func:`monthly_return` are 0.
    """
    own = {"org_code": F.lit(org_code), "parent_org": F.lit(parent_org), "org_name": F.lit(org_name), "period": F.col("period")}
    total = dict.fromkeys(own, F.lit("TOTAL"))
    counts = {c: F.col(c) if c in COUNTS else F.lit(0) for c in schemas.COUNT_FIELDS}
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    line = lambda texts: F.to_csv(F.struct(*[(texts | counts)[c].alias(c) for c in schemas.RETURN_FIELDS]), options)
    file = F.concat_ws("\n", F.lit(",".join(schemas.RETURN_FIELDS)), line(own), line(total))
    months.select(file).write.option("maxRecordsPerFile", 1).text(folder)


def return_revisions(visits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each month's five counts as they stood on the first of every later month, and whether they changed.

    A cut-off sees the deliveries ingested before it; of those, a journey's latest counts.
    Cut-offs run from ``first`` to ``last``, both the first of a month. Each journey keeps one
    version for each cut-off that changed it and adds what it counts where that version
    begins, less what the version before it counted. Running sums over the cut-offs then give
    every cut-off's figures from one pass over the visits.
    """
    cutoff = F.greatest(F.add_months(month_start("ingested_ts"), 1), F.lit(first))
    seen = visit_versions.keyed_visits(visits).withColumn("cutoff", cutoff).where(F.col("ingested_ts").isNotNull() & (F.col("cutoff") <= F.lit(last)))
    versions = keep_first(seen, ["journey_key", "cutoff"], visit_versions.LATEST_VERSION_ORDER, keep=visit_versions.RAW_COLUMNS)
    figures = visit_versions.with_stage_waits(versions).select(
        "journey_key", "cutoff", month_start("arrival_ts").alias("period"), *[F.coalesce(taken, F.lit(False)).cast("int").alias(c) for c, taken in _counted().items()]
    )
    before = Window.partitionBy("journey_key").orderBy("cutoff")
    added = figures.select("period", "cutoff", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in COUNTS])
    added = added.groupBy("period", "cutoff").agg(*[F.sum(c).alias(c) for c in COUNTS])

    cutoffs = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("cutoff")
    every = added.select("period").distinct().select("period", cutoffs).join(added, ["period", "cutoff"], "left")
    upto = Window.partitionBy("period").orderBy("cutoff")
    standing = every.select("period", "cutoff", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in COUNTS])
    standing = standing.where((F.col("cutoff") >= F.add_months("period", 1)) & (F.col("att_type1") > 0))
    now = F.struct(*COUNTS)
    return standing.select("period", "cutoff", *COUNTS, F.coalesce(F.lag(now).over(upto) != now, F.lit(False)).alias("changed"))
