"""Journey stream: a stop between the clean and fact writes heals on restart."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.plans import journey_load
from aeflow.session import new_run_dir
from aeflow.sources.warehouse import Warehouse
from aeflow.streaming.arrivals import stream_hourly_arrivals
from aeflow.streaming.journeys import stream_journeys
from aeflow.streaming.pressure import stream_bed_pressure
from tests.builders import reading, visit

# Made-up visits in three deliveries; the third re-sends A with a new discharge
# and brings a visit a month late.
BATCHES = [
    [visit("A", "2025-05-01 10:00:00", "2025-05-01 10:05:00", "Admitted", "Ward-1", discharge="2025-05-01 15:00:00"),
     visit("B", "2025-05-01 10:30:00", "2025-05-01 10:35:00", "Treated", "Majors", discharge="2025-05-01 11:00:00")],
    [visit("C", "2025-05-01 11:00:00", "2025-05-01 11:10:00", "Admitted", "ward-2", dta="2025-05-01 12:00:00"),
     visit("C", "2025-05-01 11:00:00", "2025-05-01 11:10:00", "Admitted", "ward-2", dta="2025-05-01 12:00:00")],
    [visit("A", "2025-05-01 10:00:00", "2025-05-02 09:00:00", "Treated", "Ward-1", discharge="2025-05-01 18:00:00"),
     visit("D", "2025-04-01 09:00:00", "2025-05-02 09:30:00", "Left", "Resus")],
]
CENSUS = [reading("W1", "One", "Medicine", 20, 10, "2025-05-01 09:00:00"), reading("W2", "Two", "Surgery", 10, 5, "2025-05-01 09:00:00")]


def _land(spark, folder, batches=BATCHES, schema=schemas.RAW_VISITS):
    os.makedirs(folder)
    base = time.time() - 600
    for i, rows in enumerate(batches):
        scratch = tempfile.mkdtemp(prefix="aeflow-piece-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(scratch)
        part = next(f for f in os.listdir(scratch) if f.endswith(".parquet"))
        target = os.path.join(folder, f"piece-{i}.parquet")
        shutil.copy(os.path.join(scratch, part), target)
        os.utime(target, (base + i, base + i))


def test_stop_between_clean_and_fact_heals(spark):
    run = new_run_dir(spark, "test-stream").removeprefix("file:")
    folder = f"{run}/incoming"
    _land(spark, folder)
    census_df = spark.createDataFrame(CENSUS, schemas.RAW_CENSUS)
    wh = Warehouse(spark, f"{run}/wh")
    with pytest.raises(Exception):
        stream_journeys(spark, folder, lambda: census_df, wh, f"{run}/ckpt", fail_after_clean=lambda b: b == 1)
    fact = stream_journeys(spark, folder, lambda: census_df, wh, f"{run}/ckpt")
    keys = [r["journey_key"] for r in fact.collect()]
    assert sorted(keys) == sorted(set(keys))
    assert {k.split("_")[0] for k in keys} == {"A", "B", "C", "D"}
    a = wh.read("silver.journeys").where(F.col("patient_id") == "A").first()
    assert a["discharge_reason"] == "Admitted"  # the first delivery wins
    assert wh.read("bronze.journeys").count() == 6  # each delivered row landed once


def test_arrival_dates_of_a_batch_are_collected_once(spark, monkeypatch):
    run = new_run_dir(spark, "test-dates").removeprefix("file:")
    _land(spark, f"{run}/incoming", BATCHES[:2])
    collected, arrival_dates = [], journey_load.arrival_dates
    monkeypatch.setattr(journey_load, "arrival_dates", lambda batch: collected.append(arrival_dates(batch)) or collected[-1])
    census_df = spark.createDataFrame(CENSUS, schemas.RAW_CENSUS)
    fact = stream_journeys(spark, f"{run}/incoming", lambda: census_df, Warehouse(spark, f"{run}/wh"), f"{run}/ckpt")
    assert fact.count() == 3 and len(collected) == 2


def test_pressure_run_goes_on_after_its_alert(spark):
    run = new_run_dir(spark, "test-pressure").removeprefix("file:")
    # Made-up readings of a full ward over three deliveries; the last one brings a late reading.
    full = lambda hour: reading("W1", "One", "Medicine", 20, 20, f"2025-05-01 {hour:02d}:00:00")
    _land(spark, f"{run}/incoming", [[full(9), full(10), full(11)], [full(12)], [full(13), full(8)]], schemas.RAW_CENSUS)
    runs = stream_bed_pressure(spark, f"{run}/incoming", f"{run}/state", f"{run}/ckpt").collect()
    assert [(r["run_start"].hour, r["alert_ts"].hour, r["run_end"].hour, r["readings"]) for r in runs] == [(8, 10, 13, 6)]
    assert spark.read.parquet(f"{run}/state/alerts").count() == 1


def test_arrivals_add_few_files_to_a_date(spark):
    run = new_run_dir(spark, "test-arrivals").removeprefix("file:")
    # Made-up visits on four dates.
    rows = [visit(f"P{i}", f"2025-05-0{1 + i % 4} 10:00:00", "2025-05-05 09:00:00") for i in range(400)]
    _land(spark, f"{run}/incoming", [rows])
    hours = stream_hourly_arrivals(spark, f"{run}/incoming", f"{run}/state", f"{run}/ckpt")
    assert [r["arrivals"] for r in hours.collect()] == [100] * 4
    for day in range(1, 5):
        files = [f for path, _, names in os.walk(f"{run}/state/seen_keys") if path.endswith(f"=2025-05-0{day}") for f in names]
        assert len([f for f in files if f.endswith(".parquet")]) == 1
