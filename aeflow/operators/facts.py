"""Facts of the star schema: journeys and monthly provider statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import date_key, time_key
from aeflow.operators.merge import lookup_key, number_rows


def with_date_time_keys(journeys: DataFrame) -> DataFrame:
    """``yyyyMMdd`` date keys and ``HHmm`` time keys of arrival, decision to admit and discharge."""
    return journeys.withColumns(
        {
            "arrival_date_key": date_key("arrival_ts"),
            "arrival_time_key": time_key("arrival_ts"),
            "dta_date_key": date_key("dta_ts"),
            "dta_time_key": time_key("dta_ts"),
            "discharge_date_key": date_key("discharge_ts"),
            "discharge_time_key": time_key("discharge_ts"),
        }
    )


def fact_journey(journeys: DataFrame, dim_ward: DataFrame) -> DataFrame:
    """Journey fact rows: date and time keys, the ward key (-1 when null or unmatched)
    and the measures. Patient id, reason and location are not carried."""
    keyed = with_date_time_keys(journeys)
    out = lookup_key(keyed, F.col("ward_id"), dim_ward, "ward_id", "ward_key", "ward_key")
    return out.select(*schemas.names(schemas.FACT_JOURNEY))


def fact_provider_month(months: DataFrame, dim_org: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Monthly provider fact, keys 1..n in order of date, organisation and the counts.

    Each row keeps the file name and line number that it derives from.
    """
    keyed = months.withColumn("date_key", date_key("period"))
    keyed = lookup_key(keyed, F.col("org_code"), dim_org, "org_code", "org_key", "org_key")
    order = ["date_key", "org_key", *schemas.PROVIDER_MEASURES, "file_name", "line_no"]
    out = number_rows(keyed.select(*order), [F.col(c).asc() for c in order], "fact_key", start=0, scratch_dir=scratch_dir)
    return out.select(*schemas.names(schemas.FACT_PROVIDER_MONTH), "file_name", "line_no")
