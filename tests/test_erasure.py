"""Erased patients leave every table that names them, and no load brings them back."""

import pytest
from pyspark.sql import functions as F

from aeflow.operators import journeys
from aeflow.plans import erasure, journey_load
from aeflow.session import new_run_dir
from aeflow.sources import raw
from aeflow.sources.warehouse import TABLES, Warehouse, names_patients
from tests.builders import reading, visit, write_source

# Made-up visits: ids that differ only in case or spaces, a repeat, and a visit without arrival.
VISITS = [
    visit("ab", "2025-03-01 08:10:00", "2025-03-01 08:20:00", "Admitted", "Ward-1"),
    visit("ab", "2025-03-01 08:10:00", "2025-03-01 08:20:00", "Admitted", "Ward-1"),
    visit("ab", None, "2025-03-01 09:00:00"),
    visit("AB", "2025-03-01 08:10:00", "2025-03-01 08:20:00"),
    visit("ab ", "2025-03-02 08:10:00", "2025-03-02 08:20:00"),
    visit("cd", None, "2025-03-01 09:00:00"),
    visit("ef", "2025-03-05 08:10:00", "2025-03-05 08:20:00"),
]
CENSUS = [reading("W1", "One", "Medicine", 20, 10, "2025-03-01 08:30:00")]


def _load(wh, source):
    visits = raw.read_visits(wh.spark, source)
    journey_load.run_journey_flow(wh, visits, raw.read_census(wh.spark, source))
    wh.write(journeys.visit_rejects(visits), "silver.visit_rejects")


def _named(wh):
    return {t: sorted(map(repr, wh.table(t).collect())) for t in TABLES if names_patients(t)}


def _others(tables, *patients):
    marks = [m for p in patients for m in (f"patient_id='{p}'", f"journey_key='{p}_")]
    return {t: [r for r in rows if not any(m in r for m in marks)] for t, rows in tables.items()}


def _ids(spark, *patients):
    return spark.createDataFrame([(p,) for p in patients], "patient_id string")


@pytest.fixture
def loaded(spark):
    source = write_source(spark, VISITS, CENSUS)
    wh = Warehouse(spark, new_run_dir(spark, "test-erasure"))
    _load(wh, source)
    return wh, source


def test_erased_patients_go_and_stay_away(spark, loaded):
    wh, source = loaded
    want = _others(_named(wh), "ab", "ef")
    old = erasure.erase_patients(wh, _ids(spark, "ab", "ef", "nobody", None))
    assert _named(wh) == want and all(want.values())
    # Replaced versions are named for deletion; current ones are not.
    assert old and not {wh.folder(t).current() for t in TABLES} & set(old)
    current = {t: wh.folder(t).current() for t in TABLES}
    erasure.erase_patients(wh, _ids(spark, "ab"))
    assert current == {t: wh.folder(t).current() for t in TABLES}

    _load(Warehouse(spark, wh.root), source)
    again = _named(Warehouse(spark, wh.root))
    assert again == _others(again, "ab", "ef")
    for table in ("silver.journeys", "gold.fact_journey", "silver.visit_rejects"):
        assert again[table] == want[table]


def test_erasure_is_completed_after_a_stop(spark, loaded, monkeypatch):
    wh, _ = loaded
    want = _others(_named(wh), "ab")
    write = wh.write

    def stopped(rows, table, **options):
        if table == "gold.fact_journey":
            raise RuntimeError("stopped")
        return write(rows, table, **options)

    monkeypatch.setattr(wh, "write", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_patients(wh, _ids(spark, "ab"))
    restarted = Warehouse(spark, wh.root)
    erasure.erase_patients(restarted, _ids(spark))
    assert _named(restarted) == want


def test_replaced_versions_can_be_deleted(spark, loaded):
    """A version number is not used again once its folder is gone, so no later rewrite is overlooked."""
    wh, _ = loaded
    for folder in erasure.erase_patients(wh, _ids(spark, "ab")):
        fs, path = wh.folder("silver.journeys")._fs(folder)
        fs.delete(path, True)
    rows = wh.read("silver.journeys").withColumn("location", F.lit("Majors 2"))
    wh.write(rows, "silver.journeys", mode="replace_partitions")
    assert {r["location"] for r in Warehouse(spark, wh.root).read("silver.journeys").collect()} == {"Majors 2"}
