"""Merges without MERGE INTO: insert-only loads, type 1 dimensions, surrogate keys
and key lookups, each a function from DataFrames to a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.functions import norm_code
from aeflow.session import new_run_dir

def insert_only(source: DataFrame, existing_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is not yet in the target (``NOT EXISTS`` as an anti join).

    Existing rows are never updated, so running the same load twice adds nothing.
    """
    return source.join(existing_keys.select(*keys), keys, "left_anti")


def lookup_key(
    df: DataFrame,
    code: Column,
    dim: DataFrame,
    dim_code: str,
    dim_key: str,
    out: str,
    default: int = -1,
) -> DataFrame:
    """Attach a dimension's surrogate key by business code, ``default`` when unmatched.

    The dimension must hold each code once, so the lookup never changes the row
    count; the code is compared upper-cased without trailing spaces. Spark broadcasts a
    stored dimension by the size of its files, and shuffles both sides of a larger one.
    """
    side = dim.select(F.col(dim_code).alias("_code"), F.col(dim_key).alias("_key"))
    joined = df.withColumn("_lookup", norm_code(code)).join(side, F.col("_lookup") == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_key"), F.lit(default)).cast("int")).drop("_lookup", "_code", "_key")


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str,
    start: int = 0,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without one global task.

    Rows are range-partitioned by the sort, tagged with partition id and in-partition
    position, stored once in the shared folder (or ``scratch_dir``), and offset by the
    sizes of the preceding partitions (one row per partition, so that side is bounded by
    the partition count).
    """
    spark: SparkSession = df.sparkSession
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = f"{scratch_dir.rstrip('/')}/numbering-{uuid.uuid4().hex[:10]}" if scratch_dir else new_run_dir(spark, "numbering")
    tagged.write.parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = stored.join(F.broadcast(offsets.select("_pid", "_m0", "_off")), "_pid")
    key = F.lit(start) + F.col("_off") + (F.col("_mid") - F.col("_m0")) + 1
    return out.withColumn(name, key.cast("int")).drop("_pid", "_mid", "_m0", "_off")


def ensure_unknown_member(dim: DataFrame, unknown: DataFrame, key: str) -> DataFrame:
    """Add the unknown member (key -1) unless the dimension already holds it."""
    missing = unknown.join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing)


def scd1_merge(
    current: DataFrame,
    incoming: DataFrame,
    code: str,
    key: str,
    attrs: dict[str, object],
    unknown: DataFrame,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Type 1 dimension maintenance.

    Codes in both keep their key and take the incoming attributes when any differs,
    comparing each through ``coalesce(value, attrs[name])`` (so null equals '' or
    0). New codes get keys after the largest existing key, in ascending code
    order. Codes absent from ``incoming`` keep their row. Exactly one unknown
    member is kept.
    """
    members = current.where(F.col(key) != -1)
    o = members.alias("o")
    n = incoming.select(code, *attrs).alias("n")
    joined = o.join(n, F.col(f"o.{code}") == F.col(f"n.{code}"), "full_outer")
    changed = F.lit(False)
    for a, null_as in attrs.items():
        changed = changed | (F.coalesce(F.col(f"o.{a}"), F.lit(null_as)) != F.coalesce(F.col(f"n.{a}"), F.lit(null_as)))
    in_new = F.col(f"n.{code}").isNotNull()
    take_new = in_new & (F.col(f"o.{key}").isNull() | changed)
    merged = joined.select(
        F.col(f"o.{key}").alias(key),
        F.coalesce(F.col(f"o.{code}"), F.col(f"n.{code}")).alias(code),
        *[F.when(take_new, F.col(f"n.{a}")).otherwise(F.col(f"o.{a}")).alias(a) for a in attrs],
    )
    kept = merged.where(F.col(key).isNotNull())
    fresh = merged.where(F.col(key).isNull()).drop(key)
    top = current.agg(F.max(F.when(F.col(key) > 0, F.col(key)))).first()[0] or 0
    numbered = number_rows(fresh, [F.col(code).asc()], key, start=int(top), scratch_dir=scratch_dir)
    cols = [key, code, *attrs]
    return ensure_unknown_member(kept.select(*cols).unionByName(numbered.select(*cols)), unknown, key)
