"""Journeys without patient ids, exact times or combinations of traits that single a patient out."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import day_band, month_start, norm_code

TRAITS = ["period", "day_band", "outcome", "ward_id"]


def keyed_reference(secret: bytes):
    """A function from patient ids to references that only the holder of ``secret`` can work out.

    The key travels inside a Python function: as a literal it would be part of the query's
    plan, which event logs keep.
    """

    @F.pandas_udf("string")
    def reference(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return reference


def with_traits(journeys: DataFrame, secret: bytes) -> DataFrame:
    """Clean journeys with a reference in place of the patient and traits in place of times and texts."""
    return journeys.select(
        keyed_reference(secret)("patient_id").alias("patient_ref"),
        month_start("arrival_ts").alias("period"),
        day_band(F.hour("arrival_ts")).alias("day_band"),
        norm_code("discharge_reason").alias("outcome"),
        norm_code("ward_id").alias("ward_id"),
        *schemas.MINS_COLUMNS,
        "breached_4h",
    )


def _rare(rows: DataFrame, k: int) -> DataFrame:
    """Combinations of traits that fewer than ``k`` patients share."""
    # References are hexadecimal digits; their bytes take half the room in the shuffle.
    patients = rows.groupBy(*TRAITS).agg(F.countDistinct(F.unhex("patient_ref")).alias("n"))
    return patients.where(F.col("n") < k).select(*[F.col(c).alias(f"rare_{c}") for c in TRAITS])


def _same_traits() -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in TRAITS])


def shared_by_at_least(rows: DataFrame, k: int) -> DataFrame:
    """Rows of which at least ``k`` patients share all traits, nulls counting as equal.

    The ward is taken out of rarer combinations first; what is still too rare is left out.
    Only rare combinations are joined, so a busy one never gathers in one task.
    """
    marked = rows.join(_rare(rows, k), _same_traits(), "left")
    ward = F.when(F.col("rare_period").isNull(), F.col("ward_id"))
    coarser = marked.withColumn("ward_id", ward).select(*rows.columns)
    return coarser.join(_rare(coarser, k), _same_traits(), "left_anti")
