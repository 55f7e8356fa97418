"""The monthly provider flow: landing, clean months, organisation dimension, fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeflow import schemas
from aeflow.operators import dimensions, facts, providers
from aeflow.sources.returns_csv import parse_return_lines, read_return_folder
from aeflow.sources.warehouse import ValidationError, Warehouse


def land_provider_returns(wh: Warehouse, lines: DataFrame) -> int:
    """Recreate the landing table from all files' lines, so a reload never doubles rows."""
    return wh.write(parse_return_lines(lines), "bronze.provider_months", load_name="raw_provider_returns")


def load_clean_provider_months(wh: Warehouse) -> int:
    """Replace the clean monthly table; unparseable periods go to the quarantine table."""
    landing = wh.read("bronze.provider_months")
    wh.write(providers.rejected_return_rows(landing), "silver.rejected_return_rows", load_name="rejected_return_rows")
    return wh.write(providers.clean_provider_months(landing, keep_source=True), "silver.provider_months", load_name="clean_provider_months")


def load_dim_organisation(wh: Warehouse) -> int:
    current = wh.read("gold.dim_organisation")
    months = wh.read("silver.provider_months")
    dim = dimensions.update_dim_organisation(current, months)
    return wh.write(dim, "gold.dim_organisation", load_name="dim_organisation")


def load_fact_provider_month(wh: Warehouse) -> int:
    """Rebuild the monthly fact (keys restart at 1); refuse it if the lookup changed the row count."""
    months = wh.read("silver.provider_months")
    fact = facts.fact_provider_month(months, wh.read("gold.dim_organisation"))

    def same_count(rows: int):
        if rows != months.count():
            raise ValidationError("organisation lookup changed the monthly row count")

    return wh.write(fact, "gold.fact_provider_month", load_name="fact_provider_month", check=same_count)


def run_provider_flow(wh: Warehouse, lines: DataFrame) -> None:
    """The whole monthly load: landing, clean table, organisation dimension, fact."""
    land_provider_returns(wh, lines)
    load_clean_provider_months(wh)
    load_dim_organisation(wh)
    load_fact_provider_month(wh)


def monthly_refresh(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Carry every CSV file of a folder to the monthly fact; returns it with each row's file and line.

    The landing table is recreated, so loading a folder again doubles nothing. Lines whose
    period cannot be read go to the quarantine table.
    """
    run_provider_flow(wh, read_return_folder(spark, folder))
    fact = wh.read("gold.fact_provider_month")
    return fact.select("file_name", "line_no", "date_key", "org_key", *schemas.PROVIDER_MEASURES)
