"""Hourly cycles: stored results equal the set-based replay; replays and resumes are safe."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from aeflow.plans import refresh
from aeflow.session import new_run_dir
from aeflow.sources import raw
from aeflow.sources.warehouse import Warehouse
from tests.builders import reading, visit, write_source
from tests.support import assert_same_rows

# Made-up visits over four ingestion hours: a late re-send, an exact repeat, a
# visit loaded before any census reading, an unknown ward and odd reason spellings.
VISITS = [
    visit("A", "2025-03-01 08:10:00", "2025-03-01 08:20:00.5", "Admitted", "Ward-1",
          triage="2025-03-01 08:15:00", dta="2025-03-01 09:00:00", ward="2025-03-01 10:00:00", discharge="2025-03-01 13:00:00"),
    visit("B", "2025-03-01 08:40:00", "2025-03-01 08:50:00", "admitted ", "WARD-2", dta="2025-03-01 09:30:00"),
    visit("B", "2025-03-01 08:40:00", "2025-03-01 08:50:00", "admitted ", "WARD-2", dta="2025-03-01 09:30:00"),
    visit("C", "2025-03-01 09:05:00", "2025-03-01 09:10:00", "Admitted", "Ward-3", discharge="2025-03-01 14:10:00"),
    visit("A", "2025-03-01 08:10:00", "2025-03-01 10:30:00", "Treated", "Ward-1", discharge="2025-03-01 12:00:00"),
    visit("D", "2025-03-01 10:01:00", "2025-03-01 10:45:00", "Admitted", "Ward-73", discharge="2025-03-01 11:00:00"),
    visit("E", None, "2025-03-01 10:50:00"),
    visit("F", "2025-02-01 07:00:00", "2025-03-01 11:05:00", "Left", "Ward-2"),
    visit("G", "2025-03-01 07:30:00", "2025-03-01 07:40:00", "Admitted", "Ward-1"),
    visit("H", "2025-03-01 07:45:00", None, "Admitted", "Ward-1"),
    visit("C", "2025-03-01 09:05:00", None, "Treated", "Ward-3"),
]
# Made-up census runs: the 08:30 run straddles a second, so only W2 is at its
# latest time; W3 first appears at 10:00.
CENSUS = [
    reading("W1", "One", "Medicine", 20, 10, "2025-03-01 08:30:00"),
    reading("W2 ", "Two", "Surgery", 10, 9, "2025-03-01 08:30:01"),
    reading("w1", "One", "Medicine", 20, 15, "2025-03-01 09:30:00"),
    reading("W2", "Two", "Surgery", 10, 10, "2025-03-01 09:30:00"),
    reading("W3", "Three", None, 0, 5, "2025-03-01 10:00:00"),
    reading("W1", "One", "Medicine", 25, 25, "2025-03-01 10:00:00"),
    reading("W2", "Two", "Surgery", None, 3, None),
]


REPORTED = ["silver.ward_snapshot", "silver.journeys", "gold.dim_ward", "gold.fact_journey", "gold.journey_summary"]


def _tables(wh):
    return {t: sorted(map(repr, wh.read(t).collect())) for t in ["bronze.journeys", "bronze.ward_census", *REPORTED]}


def _cycles(spark, source):
    return sorted(r[0] for r in refresh.cycle_hours(spark, source).collect())


def test_cycles_match_replay_and_are_idempotent(spark):
    source = write_source(spark, VISITS, CENSUS)
    wh = Warehouse(spark, new_run_dir(spark, "test-refresh"))
    hours = _cycles(spark, source)
    assert hours[0] == dt.datetime(2025, 3, 1, 7) and hours[-1] == refresh.LAST_CYCLE and len(hours) == 6
    refresh.run_cycles(spark, source, wh, hours[:2])
    refresh.run_cycles(spark, source, wh, hours)  # resumes after the two finished cycles
    stored = wh.read("gold.fact_journey")
    replayed = Warehouse(spark, new_run_dir(spark, "test-replay"))
    refresh.replay(replayed, raw.read_visits(spark, source), raw.read_census(spark, source))
    for table in REPORTED:
        assert_same_rows(wh.table(table), [tuple(r) for r in replayed.table(table).collect()])

    before = _tables(wh)
    refresh.run_cycle(spark, source, wh, hours[1])  # replaying a finished cycle changes nothing
    refresh.run_cycles(spark, source, wh, hours)
    assert before == _tables(wh)

    by_key = {r["journey_key"]: r for r in stored.collect()}
    assert by_key["G_20250301073000"]["ward_key"] == -1  # loaded before any census reading
    # Hour 08 saw the straddled 08:30:01 run, which holds W2 only.
    assert by_key["A_20250301081000"]["occupancy_pct"] is None
    assert by_key["A_20250301081000"]["ward_key"] == -1
    assert float(by_key["B_20250301084000"]["occupancy_pct"]) == 90.0
    assert by_key["B_20250301084000"]["ward_key"] == 1
    # W1 first appears in hour 09's snapshot, after W2 took key 1.
    keys = {r["ward_id"]: r["ward_key"] for r in wh.read("gold.dim_ward").collect()}
    assert keys == {"UNK": -1, "W2": 1, "W1": 2, "W3": 3}
    assert by_key["D_20250301100100"]["ward_key"] == -1
    # Visits without an ingestion time come last, with the latest census run, and replace nothing.
    assert float(by_key["H_20250301074500"]["occupancy_pct"]) == 100.0
    assert by_key["H_20250301074500"]["ward_key"] == 2
    assert by_key["C_20250301090500"]["mins_total"] is not None
    assert "E" not in {k.split("_")[0] for k in by_key}


def test_a_stop_after_any_write_heals(spark, monkeypatch):
    source = write_source(spark, VISITS, CENSUS)
    hour = dt.datetime(2025, 3, 1, 10)
    whole = Warehouse(spark, new_run_dir(spark, "test-whole"))
    refresh.run_cycle(spark, source, whole, hour)
    write = Warehouse.write
    wh = Warehouse(spark, new_run_dir(spark, "test-stop"))
    stops = 0
    while stops < 10:
        writes = []

        def stopping(self, *args, **kwargs):
            rows = write(self, *args, **kwargs)
            writes.append(args[1])
            if len(writes) > stops:
                raise InterruptedError
            return rows

        monkeypatch.setattr(Warehouse, "write", stopping)
        try:
            refresh.run_cycle(spark, source, wh, hour)  # gets one write further each time
            break
        except InterruptedError:
            stops += 1
    monkeypatch.setattr(Warehouse, "write", write)
    assert stops == 7 and _tables(wh) == _tables(whole)


def test_a_stop_while_partitions_are_exchanged_loses_nothing(spark, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "test-rewrite"))
    source = write_source(spark, VISITS, CENSUS)
    refresh.run_cycle(spark, source, wh, refresh.LAST_CYCLE)
    before = wh.read("silver.journeys")
    changed = before.withColumn("discharge_reason", F.lit("Other")).where("patient_id != 'F'")
    put = Warehouse._write_files
    # The table's partitions are gone and the new ones are not in place yet.
    monkeypatch.setattr(Warehouse, "_write_files", lambda *a, **k: exec("raise InterruptedError"))
    with pytest.raises(InterruptedError):
        wh.write(changed, "silver.journeys", mode="replace_partitions")
    monkeypatch.setattr(Warehouse, "_write_files", put)
    got = Warehouse(spark, wh.root).read("silver.journeys").collect()
    assert {(r["patient_id"], r["discharge_reason"]) for r in got} == {(p, "Other") for p in "ABCDGH"} | {("F", "Left")}


def test_a_stop_during_a_replacement_leaves_the_old_table(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-replace"))
    wards = spark.createDataFrame([(1, "W1", "One", "Medicine", 20), (-1, "UNK", "Unknown", "Unknown", 0)], wh.read("gold.dim_ward").schema)
    wh.write(wards, "gold.dim_ward")

    def stop(rows):
        raise InterruptedError

    for _ in range(2):
        with pytest.raises(InterruptedError):
            wh.write(wards.withColumn("ward_key", F.col("ward_key") + 1), "gold.dim_ward", check=stop)
        assert sorted(map(tuple, Warehouse(spark, wh.root).read("gold.dim_ward").collect())) == sorted(map(tuple, wards.collect()))
    wh.write(wh.read("gold.dim_ward").where("ward_key = 1"), "gold.dim_ward")  # derived from itself
    assert wh.read("gold.dim_ward").count() == 1


def test_replay_clusters_visits_before_they_grow(spark, monkeypatch):
    """Journey keys and waits are worked out after the last shuffle, not sent through it."""
    plans, write = {}, Warehouse.write

    def noted(self, df, table, *args, **options):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString(), options.get("clustered", False)
        return write(self, df, table, *args, **options)

    monkeypatch.setattr(Warehouse, "write", noted)
    wh = Warehouse(spark, new_run_dir(spark, "test-clustered"))
    source = write_source(spark, VISITS, CENSUS)
    refresh.replay(wh, raw.read_visits(spark, source), raw.read_census(spark, source))
    plan, clustered = plans["silver.journeys"]
    before, after = plan.split("RebalancePartitions", 1)
    assert clustered and "mins_total" in before and "journey_key" in before
    assert "mins_total" not in after and "journey_key" not in after
