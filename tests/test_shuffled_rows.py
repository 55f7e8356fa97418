"""What loads of many visits send through shuffles, and that key checks stay exact."""

from aeflow import schemas
from aeflow.operators import journeys
from aeflow.sources.warehouse import key_report
from tests.builders import visit


def test_the_long_journey_key_is_not_shuffled(spark):
    # Made-up visits, one delivered twice.
    rows = [visit("A", "2025-05-01 10:00:00", f"2025-05-0{d} 11:00:00") for d in (2, 1)] + [visit("B", "2025-05-01 10:00:00", "2025-05-01 11:00:00")]
    chosen = journeys.first_versions(journeys.keyed_visits(spark.createDataFrame(rows, schemas.RAW_VISITS)))
    shuffles = [line for line in chosen._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("journey_key" in line for line in shuffles)
    assert sorted((r["journey_key"], r["ingested_ts"].day) for r in chosen.collect()) == [("A_20250501100000", 1), ("B_20250501100000", 1)]


def test_key_report_counts_nulls_and_duplicates(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), (None, 1), (None, 2)], "k string, v int")
    assert key_report(rows, ["k"], ["v"]) == {"rows": 5, "null_keys": 2, "duplicate_keys": 1, "nulls": {"k": 2, "v": 1}}
    assert key_report(rows.where("v = 1"), ["k"]) == {"rows": 3, "null_keys": 1, "duplicate_keys": 0, "nulls": {"k": 1}}
