"""Landing validation, layer creation and load metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.plans import jobs, journey_load
from aeflow.session import new_run_dir
from aeflow.sources.landing import land_census, land_visits
from aeflow.sources.warehouse import ValidationError, Warehouse, create_layer_tables
from tests.builders import reading, visit, write_source


def _wh(spark, name):
    return Warehouse(spark, new_run_dir(spark, name))


def test_visit_batch_is_all_or_nothing(spark):
    wh = _wh(spark, "test-land")
    good = [visit("A", "2025-04-01 10:00:00.6", "2025-04-01 11:00:00.25")]
    assert land_visits(wh, spark.createDataFrame(good, schemas.RAW_VISITS)) == 1
    stored = wh.read("bronze.journeys").first()
    assert stored["arrival_ts"] == dt.datetime(2025, 4, 1, 10, 0, 1)
    assert stored["ingested_ts"] == dt.datetime(2025, 4, 1, 11, 0, 0, 250000)
    bad_rows = [
        [visit(None, "2025-04-01 10:00:00", "2025-04-01 11:00:00")],
        [visit("B", "2025-04-01 10:00:00", "2025-04-01 11:00:00", location="x" * 256)],
        [visit("B", "2025-04-01 10:00:00", "2025-04-01 11:00:00", reason="r" * 101)],
    ]
    for rows in bad_rows:
        with pytest.raises(ValidationError):
            land_visits(wh, spark.createDataFrame(good + rows, schemas.RAW_VISITS))
    assert wh.read("bronze.journeys").count() == 1


def test_batches_without_load_times_get_one(spark):
    wh = _wh(spark, "test-land-time")
    at = dt.datetime(2025, 6, 1, 12, 0, 0)
    census = spark.createDataFrame([reading("W1", "a", "s", 1, 1, None)], schemas.RAW_CENSUS).drop("updated_ts")
    land_census(wh, census.unionByName(census), load_time=at)
    assert {r["updated_ts"] for r in wh.read("bronze.ward_census").collect()} == {at}
    visits = spark.createDataFrame([visit("A", "2025-04-01 10:00:00", None)], schemas.RAW_VISITS).drop("ingested_ts")
    land_visits(wh, visits, load_time=at)
    assert wh.read("bronze.journeys").first()["ingested_ts"] == at
    with pytest.raises(ValidationError):
        land_census(wh, spark.createDataFrame([reading("W" * 51, "a", "s", 1, 1, "2025-01-01 00:00:00")], schemas.RAW_CENSUS))


def test_layer_tables_are_created_and_queryable(spark):
    wh = _wh(spark, "test-layers")
    out = {(r["layer"], r["table_name"]) for r in create_layer_tables(spark, wh).collect()}
    assert len(out) == 12 and ("silver", "journeys") in out and ("gold", "fact_provider_month") in out
    assert spark.sql("SELECT count(*) AS n FROM silver.journeys").first()["n"] == 0
    create_layer_tables(spark, wh)  # idempotent


def test_load_metrics_match_table_counts(spark, sf001):
    m = {r["load_name"]: r["rows_written"] for r in jobs.load_metrics(spark, sf001).collect()}
    assert len(m) == 10
    wh = jobs._journey_tables(spark, sf001, "test-metrics", "fact")
    assert m["clean_journeys"] == wh.read("silver.journeys").count()
    assert m["fact_journey"] == wh.read("gold.fact_journey").count()
    assert m["dim_ward"] == wh.read("gold.dim_ward").count()
    assert m["raw_visits"] == spark.read.parquet(f"{sf001}/ae_visits.parquet").count()


def test_rerun_of_the_journey_chain_changes_nothing(spark, sf001):
    wh = jobs._journey_tables(spark, sf001, "test-rerun", "fact")
    before = {t: wh.read(t).count() for t in ["silver.journeys", "gold.dim_ward", "gold.fact_journey"]}
    keys = sorted(tuple(r) for r in wh.read("gold.dim_ward").collect())
    journey_load.load_clean_journeys(wh, spark.read.schema(schemas.RAW_VISITS).parquet(f"{sf001}/ae_visits.parquet"))
    journey_load.load_dim_ward(wh)
    journey_load.load_fact_journey(wh)
    assert before == {t: wh.read(t).count() for t in before}
    assert keys == sorted(tuple(r) for r in wh.read("gold.dim_ward").collect())
    assert wh.read("gold.fact_journey").where(F.col("ward_key").isNull()).count() == 0


def test_upsert_keeps_the_latest_delivery(spark):
    wh = _wh(spark, "test-upsert")
    # Made-up visit and its correction an hour later.
    first = spark.createDataFrame([visit("A", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "Treated", "Majors")], schemas.RAW_VISITS)
    correction = spark.createDataFrame([visit("A", "2025-04-01 10:00:00", "2025-04-01 12:00:00", "Left", "Majors")], schemas.RAW_VISITS)
    for batch in (first, correction, first):
        journey_load.load_clean_journeys_upsert(wh, batch)
    assert [r["discharge_reason"] for r in wh.read("silver.journeys").collect()] == ["Left"]


def test_second_load_returns_late_visits_of_dates_already_loaded(spark):
    visits = [
        visit("A", "2025-06-30 10:00:00", "2025-06-30 11:00:00"),
        visit("B", "2025-06-29 10:00:00", "2025-06-29 11:00:00"),
        visit("A", "2025-06-30 10:00:00", "2025-07-02 11:00:00", reason="Admitted"),
        visit("C", "2025-06-30 10:00:00", "2025-07-02 11:00:00"),
        visit("D", "2025-07-02 10:00:00", "2025-07-02 11:00:00"),
    ]
    source = write_source(spark, visits, [reading("W1", "a", "s", 10, 5, "2025-06-01 00:00:00")])
    added = ["C_20250630100000", "D_20250702100000"]
    assert sorted(r["journey_key"] for r in jobs.silver_journeys_incremental(spark, source).collect()) == added
    assert sorted(r["journey_key"] for r in jobs.gold_fact_journey_incremental(spark, source).collect()) == added
