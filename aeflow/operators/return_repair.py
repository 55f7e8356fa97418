"""Recover provider lines and counts that the monthly load drops or reads as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import norm_code, parse_period, whole_number
from aeflow.operators.providers import MEASURE_FIELDS, is_totals


def _only(value: Column) -> Column:
    """A group's value if it has but one."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def _org_code() -> Column:
    code = norm_code("org_code")
    return F.when(code != "", code)


def _count(field: str) -> Column:
    return whole_number(field, separators=True).cast("long")


def file_evidence(lines: DataFrame) -> DataFrame:
    """What each file tells of a damaged line: its only period, and by field the one count that a column lacks.

    A totals line is trusted if it is the file's only one and every column without
    unreadable counts adds up to it.
    """
    fields = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in schemas.COUNT_FIELDS]))
    texts = lines.select("file_name", parse_period("period").alias("period"), is_totals(F.col("org_code")).alias("totals"), fields)
    counts = texts.withColumn("n", _count("text"))
    columns = counts.groupBy("file_name", "field").agg(
        F.min("period").alias("first"),
        F.max("period").alias("last"),
        F.count_if("totals").alias("totals_lines"),
        F.max(F.when(F.col("totals"), F.col("n"))).alias("total"),
        F.coalesce(F.sum(F.when(~F.col("totals"), F.col("n"))), F.lit(0)).alias("sum"),
        F.count_if(~F.col("totals") & F.col("n").isNull()).alias("unread"),
    )
    adds_up = (F.col("unread") > 0) | F.col("total").isNull() | (F.col("sum") == F.col("total"))
    lacks = F.col("total") - F.col("sum")
    lacking = F.when((F.col("unread") == 1) & (lacks >= 0), F.struct("field", lacks.alias("n")))
    files = columns.groupBy("file_name").agg(
        F.when(F.min("first") == F.max("last"), F.min("first")).alias("file_period"),
        F.bool_and((F.col("totals_lines") == 1) & adds_up).alias("trusted"),
        F.collect_list(lacking).alias("lacking"),  # at most one for each count column
    )
    return files.select("file_name", "file_period", F.when(F.col("trusted"), F.map_from_entries("lacking")).alias("missing"))


def repaired_returns(landing: DataFrame) -> DataFrame:
    """Provider lines with unreadable fields recovered from the files' other lines and totals.

    Lines of a file that are equal in all fields count once, under their lowest number;
    totals lines are left out. An unreadable period becomes the only one that the file's
    other lines have, an absent code the only one under which any file has the organisation's
    name, and a column's only unreadable count what the totals line leaves for it. Correct
    thousands separators are read. What cannot be recovered is null. ``repaired`` lists the
    columns that have a value here which the monthly load would not have read.
    """
    lines = landing.groupBy("file_name", *schemas.RETURN_FIELDS).agg(F.min("line_no").alias("line_no"))
    names = lines.where("org_name is not null").groupBy("org_name").agg(_only(_org_code()).alias("name_code"))
    rows = lines.where(~is_totals(F.col("org_code"))).join(file_evidence(lines), "file_name").join(names, "org_name", "left")
    # What the monthly load reads of each column, and what the line itself tells beyond that.
    read = {"period": parse_period("period"), "org_code": _org_code(), **{m: whole_number(c) for m, c in MEASURE_FIELDS.items()}}
    rows = rows.withColumns({f"read_{c}": v for c, v in read.items()})
    values = {
        "period": F.coalesce("read_period", "file_period"),
        "org_code": F.coalesce("read_org_code", "name_code"),
        **{m: F.coalesce(F.col(f"read_{m}").cast("long"), _count(c), F.col("missing")[c]) for m, c in MEASURE_FIELDS.items()},
    }
    rows = rows.select("file_name", "line_no", "org_name", *[F.col(f"read_{c}") for c in read], *[v.alias(c) for c, v in values.items()])
    repaired = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & F.col(f"read_{c}").isNull(), F.lit(c)) for c in values]))
    return rows.select("file_name", "line_no", "period", "org_code", "org_name", *MEASURE_FIELDS, repaired.alias("repaired"))
