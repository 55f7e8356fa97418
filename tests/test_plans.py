"""Physical plans: broadcast dimension joins, pruned scans, no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from aeflow.operators import facts, journeys, snapshot
from aeflow.plans import jobs, journey_load
from aeflow.sources import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["silver_journeys", "gold_fact_journey", "kpi_waits_by_ward", "occupancy_as_of_dta", "patient_episode_linking",
     "stage_wait_percentiles", "silver_provider_months", "provider_returns_reconciliation", "ward_history_scd2",
     "ed_hourly_census", "visit_rejects"],
)
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dimension_and_snapshot_joins_are_broadcast(spark, sf001):
    star = jobs.journey_star(spark, sf001)
    assert "BroadcastHashJoin" in _plan(star.fact)
    assert "BroadcastHashJoin" in _plan(star.journeys)


def test_scan_reads_only_needed_columns(spark, sf001):
    census = raw.read_census(spark, sf001)
    plan = _plan(snapshot.current_snapshot(census).select("ward_id", "occupancy_pct"))
    assert "ReadSchema" in plan
    j = journeys.keyed_visits(raw.read_visits(spark, sf001)).select("journey_key")
    read = [line for line in _plan(j).splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("location" not in line and "ingested_ts" not in line for line in read)
    assert any("IsNotNull(arrival_ts)" in line for line in _plan(j).splitlines())


def test_loading_new_facts_reads_only_the_dates_that_lack_them(spark, sf001):
    wh = jobs._journey_tables(spark, sf001, "test-pruning", "fact")
    day = wh.read("silver.journeys").agg({"arrival_date": "max"}).first()[0]
    extra = wh.read("silver.journeys").where(F.col("arrival_date") == day).withColumn("journey_key", F.concat("journey_key", F.lit("x")))
    added = extra.count()
    wh.write(extra, "silver.journeys", mode="append")
    assert journey_load.dates_behind(wh) == [day]
    new = journey_load.new_facts(wh, [day])
    scans = [line for line in _plan(new).splitlines() if "FileScan" in line and "arrival_date" in line]
    assert len(scans) == 2 and all("PartitionFilters: [isnotnull(arrival_date" in line for line in scans)
    assert new.count() == added


def test_asof_lookup_has_no_window_over_lookups(spark, sf001):
    found = jobs.occupancy_as_of_dta(spark, sf001)
    windows = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line]
    assert windows and not any("journey_key" in line or "patient_id" in line for line in windows)


def _exchanges(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line]


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_finding_stored_journeys_moves_no_delivery_again(spark, sf001, no_broadcasts):
    wh = jobs._journey_tables(spark, sf001, "test-second-load", "silver")
    new = journeys.new_journeys_by_date(raw.read_visits(spark, sf001), wh.read("silver.ward_snapshot"), wh.read("silver.journeys"))
    moved = _exchanges(new)
    assert len([m for m in moved if "hashpartitioning(patient_id" in m]) == 2  # deliveries, stored keys
    assert not any("hashpartitioning(journey_key" in m for m in moved)
    assert new.count() == 0


def test_a_first_load_moves_visits_once(spark, sf001):
    wh = jobs._journey_tables(spark, sf001, "test-first-load", "silver")
    visits, snap = raw.read_visits(spark, sf001), wh.read("silver.ward_snapshot")
    for clean in (journeys.new_journeys_by_date(visits, snap), journeys.upsert_journeys(visits, snap)):
        moved = [line for line in _plan(clean).splitlines() if "Exchange" in line and "BroadcastExchange" not in line and "RoundRobin" not in line]
        assert len(moved) == 1 and "rangepartitioning(arrival_ts" in moved[0]


def test_rejects_group_only_repeated_deliveries(spark, sf001, no_broadcasts):
    plan = journeys.visit_rejects(raw.read_visits(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2  # before versions are counted and before one is chosen


def test_breach_model_works_out_journeys_once(spark, sf001):
    assert "Aggregate" not in _plan(jobs.breach_risk_model(spark, sf001))  # scored from stored journeys


def test_column_profile_deals_rows_out_before_counting_values(spark, sf001):
    plan = _plan(jobs.raw_column_profile(spark, sf001))
    assert plan.count("REBALANCE_PARTITIONS_BY_NONE") == 3  # one for each table
