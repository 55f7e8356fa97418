"""Column profile of raw tables: rows, nulls and exact distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column. Values are compared as exact text (timestamps to the
    microsecond); every column is counted in the same pass: rows are unpivoted to
    (column, value), counted per value map-side, then per column.

    A task holds the distinct values of its rows. Rows are first dealt out in pieces of one
    size, so that this does not depend on how large the files' parts are."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])
    )
    per_value = df.hint("rebalance").select(cells.alias("_c")).groupBy("_c.column_name", "_c.v").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_count"),
        F.count("v").cast("long").alias("distinct_count"),
    )
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count")
