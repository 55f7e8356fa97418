"""Jobs a user runs: each takes a session and the folder holding the raw inputs
(``ae_visits``, ``ward_census``, ``return_lines`` as Parquet) and returns a DataFrame.

Jobs that maintain tables write them under a fresh folder inside the shared
``spark.checkpoint.dir`` and return the stored result; reporting jobs compose the
same operators without writing.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.operators import (
    census_analytics,
    deidentify,
    models,
    own_return,
    profile,
    dimensions,
    facts,
    journey_analytics,
    journeys,
    kpis,
    providers,
    quality,
    return_repair,
    snapshot,
)
from aeflow.plans import journey_load, provider_load, refresh
from aeflow.session import new_run_dir
from aeflow.sources import raw
from aeflow.sources.landing import land_census, land_visits
from aeflow.sources.returns_csv import parse_return_lines
from aeflow.sources.warehouse import TABLES, Warehouse, create_layer_tables

# Cut-over between the first and second load of the two-load jobs.
SECOND_LOAD_FROM = "2025-07-01 00:00:00"


def warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


# --- lazily composed layers (no writes) ----------------------------------------------


@dataclass
class JourneyStar:
    """Clean journeys, snapshot, ward dimension and journey fact of one full load."""

    snapshot: DataFrame
    journeys: DataFrame
    dim_ward: DataFrame
    fact: DataFrame


def journey_star(spark: SparkSession, source_dir: str) -> JourneyStar:
    """The journeys and facts as a query over the visits; the small snapshot and dimension are stored."""
    wh = warehouse(spark, "star")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_dim_ward(wh)
    snap, dim = wh.table("silver.ward_snapshot"), wh.table("gold.dim_ward")
    clean = journeys.clean_journeys(raw.read_visits(spark, source_dir), snap)
    return JourneyStar(snap, clean, dim, facts.fact_journey(clean, dim))


def clean_journeys_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "snapshot")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    return journeys.clean_journeys(raw.read_visits(spark, source_dir), wh.table("silver.ward_snapshot"))


def provider_months_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.clean_provider_months(parse_return_lines(raw.read_return_lines(spark, source_dir)))


# --- landing -------------------------------------------------------------------------


def land_visit_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every raw visit row as one batch to an empty raw visit table."""
    wh = warehouse(spark, "land-visits")
    land_visits(wh, raw.read_visits(spark, source_dir))
    return wh.table("bronze.journeys")


def land_ward_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every census row as one batch to an empty raw census table."""
    wh = warehouse(spark, "land-census")
    land_census(wh, raw.read_census(spark, source_dir))
    return wh.table("bronze.ward_census")


def load_provider_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate the provider landing table from all return files."""
    wh = warehouse(spark, "land-returns")
    provider_load.land_provider_returns(wh, raw.read_return_lines(spark, source_dir))
    return wh.table("bronze.provider_months")


def create_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the three layers and their tables in a fresh warehouse."""
    return create_layer_tables(spark, warehouse(spark, "layers"))


# --- journey flow --------------------------------------------------------------------


def silver_ward_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "snapshot")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    return wh.table("silver.ward_snapshot")


def _journey_tables(spark: SparkSession, source_dir: str, purpose: str, through: str) -> Warehouse:
    wh = warehouse(spark, purpose)
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_clean_journeys(wh, raw.read_visits(spark, source_dir))
    if through in ("dim", "fact"):
        journey_load.load_dim_ward(wh)
    if through == "fact":
        journey_load.load_fact_journey(wh)
    return wh


def silver_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean journeys inserted into an empty clean table (first delivery wins)."""
    wh = _journey_tables(spark, source_dir, "silver-journeys", "silver")
    return wh.table("silver.journeys")


def gold_dim_ward(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "dim-ward")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_dim_ward(wh)
    return wh.table("gold.dim_ward")


def gold_fact_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _journey_tables(spark, source_dir, "fact-journey", "fact")
    return wh.table("gold.fact_journey")


def _census_before(spark, source_dir, cutoff):
    return raw.read_census(spark, source_dir).where(F.col("updated_ts") < F.lit(cutoff).cast("timestamp_ntz"))


def _visits_before(spark, source_dir, cutoff):
    return raw.read_visits(spark, source_dir).where(F.col("ingested_ts") < F.lit(cutoff).cast("timestamp_ntz"))


def _keys_now(wh: Warehouse, table: str) -> DataFrame:
    """The journey keys a table holds now and their arrival dates, stored apart."""
    before = wh.folder("control/keys_before")
    keys = wh.read(table).select("journey_key", *TABLES[table].partition_by)
    before.replace(keys)
    return before.read(keys.schema)


def _added_since(wh: Warehouse, table: str, before: DataFrame) -> DataFrame:
    """Rows that insert-only loads added to a table since its keys were those of ``before``."""
    rows = wh.read(table)
    added = journey_load.not_held(rows, before, journey_load.dates_grown(rows, before))
    return added.select(*TABLES[table].schema.names)


def silver_journeys_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows the second of two loads adds on top of the first."""
    wh = warehouse(spark, "silver-incremental")
    journey_load.load_ward_snapshot(wh, _census_before(spark, source_dir, SECOND_LOAD_FROM))
    journey_load.load_clean_journeys(wh, _visits_before(spark, source_dir, SECOND_LOAD_FROM))
    before = _keys_now(wh, "silver.journeys")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_clean_journeys(wh, raw.read_visits(spark, source_dir))
    return _added_since(wh, "silver.journeys", before)


def gold_dim_ward_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "dim-ward-two")
    for census in (_census_before(spark, source_dir, SECOND_LOAD_FROM), raw.read_census(spark, source_dir)):
        journey_load.load_ward_snapshot(wh, census)
        journey_load.load_dim_ward(wh)
    return wh.table("gold.dim_ward")


def gold_fact_journey_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows the second of two full journey-chain loads appends."""
    wh = warehouse(spark, "fact-incremental")
    journey_load.load_ward_snapshot(wh, _census_before(spark, source_dir, SECOND_LOAD_FROM))
    journey_load.load_clean_journeys(wh, _visits_before(spark, source_dir, SECOND_LOAD_FROM))
    journey_load.load_dim_ward(wh)
    journey_load.load_fact_journey(wh)
    before = _keys_now(wh, "gold.fact_journey")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_clean_journeys(wh, raw.read_visits(spark, source_dir))
    journey_load.load_dim_ward(wh)
    journey_load.load_fact_journey(wh)
    return _added_since(wh, "gold.fact_journey", before)


def hourly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journey fact left by running every hourly cycle of the year in order."""
    wh = warehouse(spark, "hourly-refresh")
    refresh.replay(wh, raw.read_visits(spark, source_dir), raw.read_census(spark, source_dir))
    return wh.table("gold.fact_journey")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's summary of waits and occupancy after the last hourly cycle."""
    wh = warehouse(spark, "dashboard")
    refresh.replay(wh, raw.read_visits(spark, source_dir), raw.read_census(spark, source_dir))
    return wh.table("gold.journey_summary")


def backfill_month(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """The journey fact after one month was rebuilt from the raw visits' latest deliveries."""
    wh = _journey_tables(spark, source_dir, "backfill", "fact")
    journey_load.backfill_month(wh, raw.read_visits(spark, source_dir), month)
    return wh.table("gold.fact_journey")


def silver_journeys_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean journeys where the latest delivery of each visit wins, upserted into the clean table."""
    wh = warehouse(spark, "silver-upsert")
    journey_load.load_ward_snapshot(wh, raw.read_census(spark, source_dir))
    journey_load.load_clean_journeys_upsert(wh, raw.read_visits(spark, source_dir))
    return wh.table("silver.journeys")


# --- provider flow -------------------------------------------------------------------


def silver_provider_months(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "provider-months")
    provider_load.land_provider_returns(wh, raw.read_return_lines(spark, source_dir))
    provider_load.load_clean_provider_months(wh)
    return wh.table("silver.provider_months")


def rejected_return_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "provider-rejects")
    provider_load.land_provider_returns(wh, raw.read_return_lines(spark, source_dir))
    provider_load.load_clean_provider_months(wh)
    return wh.table("silver.rejected_return_rows")


def gold_dim_organisation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "dim-org")
    provider_load.land_provider_returns(wh, raw.read_return_lines(spark, source_dir))
    provider_load.load_clean_provider_months(wh)
    provider_load.load_dim_organisation(wh)
    return wh.table("gold.dim_organisation")


def gold_fact_provider_month(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "fact-provider")
    provider_load.run_provider_flow(wh, raw.read_return_lines(spark, source_dir))
    return wh.table("gold.fact_provider_month")


def gold_dim_organisation_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation dimension after a load of periods before 2025 and a load of all periods."""
    wh = warehouse(spark, "dim-org-two")
    provider_load.land_provider_returns(wh, raw.read_return_lines(spark, source_dir))
    provider_load.load_clean_provider_months(wh)
    months = wh.read("silver.provider_months")
    for part in (months.where(F.col("period") < F.lit("2025-01-01").cast("date")), months):
        dim = dimensions.update_dim_organisation(wh.read("gold.dim_organisation"), part)
        wh.write(dim, "gold.dim_organisation", load_name="dim_organisation")
    return wh.table("gold.dim_organisation")


def provider_returns_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.reconciliation(parse_return_lines(raw.read_return_lines(spark, source_dir)))


def repair_provider_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider lines with unreadable periods, codes and counts recovered where the files allow it."""
    return return_repair.repaired_returns(parse_return_lines(raw.read_return_lines(spark, source_dir)))


def organisation_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.name_changes(provider_months_frame(spark, source_dir))


def provider_missing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.missing_months(provider_months_frame(spark, source_dir))


def national_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.national_totals(provider_months_frame(spark, source_dir))


def provider_four_hour_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.four_hour_performance(provider_months_frame(spark, source_dir))


def provider_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.league_table(provider_four_hour_performance(spark, source_dir))


def provider_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.year_on_year(provider_four_hour_performance(spark, source_dir))


def provider_rolling_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    return providers.rolling_three_months(provider_four_hour_performance(spark, source_dir))


def local_vs_national_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department four-hour breach rate per month against the national rate."""
    j = clean_journeys_frame(spark, source_dir)
    local = j.groupBy(F.trunc(F.to_date("arrival_ts"), "month").alias("period")).agg(
        F.count("mins_total").cast("long").alias("local_completed"),
        F.sum(F.when(F.col("mins_total").isNotNull(), F.col("breached_4h"))).alias("_b"),
    )
    nat = providers.national_totals(provider_months_frame(spark, source_dir)).select(
        "period",
        F.col("attendances").alias("national_attendances"),
        F.when(F.col("attendances") != 0, 100.0 * F.col("over_4h") / F.col("attendances")).alias("national_over_4h_pct"),
    )
    out = local.join(nat, "period", "full_outer")
    lb = F.when(F.col("local_completed") > 0, 100.0 * F.col("_b") / F.col("local_completed"))
    out = out.withColumn("local_breach_pct", lb)
    return out.select(
        "period", "local_completed", "local_breach_pct", "national_attendances", "national_over_4h_pct",
        (F.col("local_breach_pct") - F.col("national_over_4h_pct")).alias("gap"),
    )


# --- dimensions and checks -----------------------------------------------------------


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored date dimension: whole years of all dates that the two facts carry."""
    wh = warehouse(spark, "dim-date")
    star = journey_star(spark, source_dir)
    wh.write(dimensions.dim_date(spark, star.fact, provider_months_frame(spark, source_dir)), "gold.dim_date", load_name="dim_date")
    return wh.table("gold.dim_date")


def _full_load(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    """Both flows into empty targets, with the date and time dimensions."""
    wh = _journey_tables(spark, source_dir, purpose, "fact")
    provider_load.run_provider_flow(wh, raw.read_return_lines(spark, source_dir))
    dd = dimensions.dim_date(spark, wh.read("gold.fact_journey"), wh.read("silver.provider_months"))
    wh.write(dd, "gold.dim_date", load_name="dim_date")
    wh.write(dimensions.dim_time(spark), "gold.dim_time", load_name="dim_time")
    return wh


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _full_load(spark, source_dir, "quality")
    report = quality.quality_report(
        spark, wh.read("silver.journeys"), wh.read("silver.ward_snapshot"), wh.read("gold.fact_journey"), wh.read("gold.dim_date")
    )
    wh.write(report, "gold.quality_report", load_name="quality_report")
    return wh.table("gold.quality_report")


_PK = {
    "clean_journeys": ("silver.journeys", "journey_key"),
    "ward_snapshot": ("silver.ward_snapshot", "ward_id"),
    "dim_date": ("gold.dim_date", "date_key"),
    "dim_time": ("gold.dim_time", "time_key"),
    "dim_ward": ("gold.dim_ward", "ward_key"),
    "fact_journey": ("gold.fact_journey", "journey_key"),
    "dim_organisation": ("gold.dim_organisation", "org_key"),
    "fact_provider_month": ("gold.fact_provider_month", "fact_key"),
}


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _full_load(spark, source_dir, "pk-check")
    return quality.primary_key_checks(spark, {n: (wh.read(t), k) for n, (t, k) in _PK.items()})


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _full_load(spark, source_dir, "nn-check")
    tables = {
        "raw_visits": (raw.read_visits(spark, source_dir), ["patient_id"]),
        "raw_census": (raw.read_census(spark, source_dir), ["ward_id"]),
        "clean_journeys": (wh.read("silver.journeys"), ["journey_key"]),
        "ward_snapshot": (wh.read("silver.ward_snapshot"), ["ward_id"]),
        "clean_provider_months": (wh.read("silver.provider_months"), ["period", "org_code"]),
        "dim_ward": (wh.read("gold.dim_ward"), ["ward_key", "ward_id"]),
        "dim_organisation": (wh.read("gold.dim_organisation"), ["org_key", "org_code"]),
        "fact_journey": (wh.read("gold.fact_journey"), ["journey_key", "arrival_date_key", "arrival_time_key", "ward_key"]),
        "fact_provider_month": (wh.read("gold.fact_provider_month"), ["fact_key", "date_key", "org_key"]),
    }
    return quality.not_null_checks(spark, tables)


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _full_load(spark, source_dir, "fk-check")
    fj, fp = wh.read("gold.fact_journey"), wh.read("gold.fact_provider_month")
    refs = {
        "fact_journey.arrival_date_key": (fj, "arrival_date_key", wh.read("gold.dim_date"), "date_key"),
        "fact_journey.arrival_time_key": (fj, "arrival_time_key", wh.read("gold.dim_time"), "time_key"),
        "fact_journey.ward_key": (fj, "ward_key", wh.read("gold.dim_ward"), "ward_key"),
        "fact_provider_month.date_key": (fp, "date_key", wh.read("gold.dim_date"), "date_key"),
        "fact_provider_month.org_key": (fp, "org_key", wh.read("gold.dim_organisation"), "org_key"),
    }
    return quality.foreign_key_checks(spark, refs)


def duplicate_journey_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.duplicate_journey_keys(raw.read_visits(spark, source_dir))


def latest_snapshot_per_ward(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.latest_per_ward(raw.read_census(spark, source_dir))


def visit_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, "visit-rejects")
    wh.write(journeys.visit_rejects(raw.read_visits(spark, source_dir)), "silver.visit_rejects", load_name="visit_rejects")
    return wh.table("silver.visit_rejects")


def negative_wait_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.negative_wait_rows(clean_journeys_frame(spark, source_dir))


def census_out_of_range_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.out_of_range_readings(raw.read_census(spark, source_dir))


# --- reporting -----------------------------------------------------------------------


def kpi_waits_by_ward(spark: SparkSession, source_dir: str) -> DataFrame:
    star = journey_star(spark, source_dir)
    return kpis.waits_by_ward(star.fact, star.dim_ward)


def kpi_waits_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.waits_by_day(journey_star(spark, source_dir).fact)


def kpi_waits_by_time_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.waits_by_time_band(journey_star(spark, source_dir).fact, dimensions.dim_time(spark))


def kpi_ward_occupancy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ward_occupancy_daily(raw.read_census(spark, source_dir))


def kpi_wait_vs_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.wait_vs_occupancy(journey_star(spark, source_dir).fact)


def admissions_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    star = journey_star(spark, source_dir)
    return kpis.admissions_by_specialty(star.fact, star.dim_ward)


def occupancy_as_of_dta(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.occupancy_as_of_dta(clean_journeys_frame(spark, source_dir), raw.read_census(spark, source_dir))


def occupancy_at_arrival_vs_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.occupancy_at_arrival_vs_breach(clean_journeys_frame(spark, source_dir), raw.read_census(spark, source_dir))


def ward_occupancy_hourly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.occupancy_hourly_series(spark, raw.read_census(spark, source_dir))


def ward_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.ward_history_scd2(raw.read_census(spark, source_dir))


def bed_pressure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.bed_pressure_runs(raw.read_census(spark, source_dir))


def stage_wait_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.stage_wait_percentiles(clean_journeys_frame(spark, source_dir))


def stage_wait_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.stage_wait_quantiles_approx(clean_journeys_frame(spark, source_dir))


def distinct_patients_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.distinct_patients_monthly(clean_journeys_frame(spark, source_dir))


def distinct_patients_monthly_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.distinct_patients_monthly_approx(clean_journeys_frame(spark, source_dir))


def patient_episode_linking(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.episodes(clean_journeys_frame(spark, source_dir))


def reattendance_within_7_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.reattendance(clean_journeys_frame(spark, source_dir))


def ed_hourly_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.department_census_by_hour(spark, clean_journeys_frame(spark, source_dir))


def patient_flow_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.patient_flow(clean_journeys_frame(spark, source_dir))


def ward_census_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_analytics.ward_census_gaps(raw.read_census(spark, source_dir))


def bed_demand_vs_free_beds(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    return census_analytics.bed_demand_vs_free_beds(clean_journeys_frame(spark, source_dir), raw.read_census(spark, source_dir), year)


def own_monthly_return(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    org_code: str = "OWN",
    org_name: str = "OWN DEPARTMENT",
    parent_org: str = "OWN REGION",
) -> DataFrame:
    """The department's counts per month, also written as one provider file each into ``folder``."""
    months = own_return.monthly_return(clean_journeys_frame(spark, source_dir))
    own_return.write_return_files(months, folder or new_run_dir(spark, "own-return"), org_code, org_name, parent_org)
    return months


def return_revisions(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 2, 1), last: dt.date = dt.date(2026, 3, 1)
) -> DataFrame:
    """How the counts of each month's own return change from one month's first day to the next."""
    return own_return.return_revisions(raw.read_visits(spark, source_dir), first, last)


def deidentified_extract(
    spark: SparkSession, source_dir: str, secret: bytes | None = None, k: int = 5, folder: str | None = None
) -> DataFrame:
    """Journeys for research outside the department, written as files into ``folder``.

    ``secret`` makes the patient references: the same key gives the same ones again. It is
    stored nowhere. Without one a random key is used, so nobody can link the references.
    """
    folder = folder or f"{new_run_dir(spark, 'extract')}/journeys"
    rows = deidentify.with_traits(clean_journeys_frame(spark, source_dir), secret or secrets.token_bytes(32))
    # Counted twice and then written; lost blocks are computed again.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deidentify.shared_by_at_least(rows, k).write.option("compression", "zstd").parquet(folder)
    finally:
        rows.unpersist()
    return spark.read.schema(rows.schema).parquet(folder)


def long_stays_12h(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.long_stays(clean_journeys_frame(spark, source_dir))


def trolley_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.trolley_waits(clean_journeys_frame(spark, source_dir))


def arrivals_by_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.arrivals_by_hour_weekday(clean_journeys_frame(spark, source_dir))


def visit_stage_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.stage_funnel(clean_journeys_frame(spark, source_dir))


def stale_open_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = raw.read_visits(spark, source_dir)
    as_of = visits.select(F.max("ingested_ts")).scalar()
    return journey_analytics.stale_open_visits(clean_journeys_frame(spark, source_dir), as_of)


def late_visits_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return journey_analytics.late_arrivals(journeys.keyed_visits(raw.read_visits(spark, source_dir)))


def journey_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.journey_corrections(raw.read_visits(spark, source_dir))


def audit_sample_visits(spark: SparkSession, source_dir: str, seed: int = 20250101) -> DataFrame:
    return journey_analytics.audit_sample(clean_journeys_frame(spark, source_dir), seed)


# --- run metrics, profiles and models ------------------------------------------------


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written and seconds taken by each load of one full run of both flows."""
    wh = warehouse(spark, "load-metrics")
    journey_load.run_journey_flow(wh, raw.read_visits(spark, source_dir), raw.read_census(spark, source_dir))
    provider_load.run_provider_flow(wh, raw.read_return_lines(spark, source_dir))
    names = [
        "raw_visits", "raw_census", "raw_provider_returns", "ward_snapshot", "clean_journeys",
        "dim_ward", "fact_journey", "clean_provider_months", "dim_organisation", "fact_provider_month",
    ]
    rows = [(m.load_name, int(m.rows_written), float(m.seconds)) for m in wh.metrics if m.load_name in names]
    return spark.createDataFrame(rows, "load_name string, rows_written bigint, seconds double")


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name, df in (
        ("ae_visits", raw.read_visits(spark, source_dir)),
        ("ward_census", raw.read_census(spark, source_dir)),
        ("return_lines", raw.read_return_lines(spark, source_dir)),
    ):
        p = profile.column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def breach_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breach probability of last-quarter journeys from a model fitted on earlier ones."""
    run = new_run_dir(spark, "breach-model")
    # Fitting passes over the journeys several times, so they are worked out once and stored.
    facts_known = clean_journeys_frame(spark, source_dir).select(*models.BREACH_COLUMNS)
    facts_known.write.option("compression", "zstd").parquet(f"{run}/journeys")
    return models.breach_risk(spark.read.schema(facts_known.schema).parquet(f"{run}/journeys"), f"{run}/model")


def daily_attendance_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.attendance_forecast(clean_journeys_frame(spark, source_dir))


def provider_peer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    landing = parse_return_lines(raw.read_return_lines(spark, source_dir))
    kept = providers.clean_provider_months(landing, keep_source=True).select("file_name", "line_no")
    return models.peer_groups(models.provider_profiles(landing, kept))


def breach_by_provider_peer_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-hour performance per peer group and month; the groups are formed once and stored."""
    groups = provider_peer_groups(spark, source_dir)
    stored = warehouse(spark, "peer-groups").folder("control/peer_groups")
    stored.replace(groups)
    return providers.performance_by_group(provider_four_hour_performance(spark, source_dir), stored.read(groups.schema))
