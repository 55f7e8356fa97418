"""Edge cases of the column functions and merges, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import (
    date_key,
    lenient_int,
    minute_boundaries,
    occupancy_pct,
    parse_period,
    round_to_second,
    time_key,
)
from aeflow.operators import dimensions, journeys, providers, snapshot
from aeflow.operators.merge import insert_only, number_rows
from aeflow.sources.returns_csv import parse_return_lines
from tests.builders import reading, ts, visit


def test_minute_boundaries_and_breach(spark):
    rows = [
        ("10:00:00", "14:00:00", 240, 0),
        ("10:00:00", "14:00:59", 240, 0),
        ("10:00:59", "14:01:00", 241, 1),
        ("10:00:00", "09:59:59", -1, 0),
        ("10:00:00", None, None, 0),
    ]
    data = [visit("P", f"2025-04-01 {a}", "2025-04-01 15:00:00", discharge=f"2025-04-01 {b}" if b else None) for a, b, _, _ in rows]
    out = journeys.with_stage_waits(spark.createDataFrame(data, schemas.RAW_VISITS)).collect()
    assert [(r["mins_total"], r["breached_4h"]) for r in out] == [(m, b) for _, _, m, b in rows]


@pytest.mark.parametrize(
    "occupied,total,expected",
    [(2, 3, "66.67"), (1, 32, "3.13"), (23, 160, "14.38"), (5, 0, "0.00"), (5, None, "0.00"), (None, 20, None), (22, 20, "110.00"),
     (1, 3, "33.33"), (0, 7, "0.00")],
)
def test_occupancy_rounding(spark, occupied, total, expected):
    df = spark.createDataFrame([(occupied, total)], "o int, t int")
    got = df.select(occupancy_pct("o", "t").alias("p")).first()["p"]
    assert got == (Decimal(expected) if expected is not None else None)


def test_keys_and_rounding(spark):
    df = spark.createDataFrame([(ts("2025-04-01 00:05:09"), ts("2025-04-01 23:59:59.5"), ts("2025-04-01 10:00:00.4999"))],
                               "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    r = df.select(
        journeys.journey_key(F.lit("P1"), "a").alias("k"), date_key("a").alias("d"), time_key("a").alias("t"),
        round_to_second("b").alias("rb"), round_to_second("c").alias("rc"),
    ).first()
    assert (r["k"], r["d"], r["t"]) == ("P1_20250401000509", 20250401, 5)
    assert r["rb"] == dt.datetime(2025, 4, 2, 0, 0, 0) and r["rc"] == dt.datetime(2025, 4, 1, 10, 0, 0)


def test_admitting_ward_and_occupancy_join(spark):
    snap = snapshot.current_snapshot(spark.createDataFrame(
        [reading("W4", "Four", "Med", 10, 5, "2025-04-01 09:00:00")], schemas.RAW_CENSUS))
    data = [
        visit("A", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "Admitted", "Ward-4"),
        visit("B", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "admitted", "ward-4"),
        visit("C", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "Treated", "Ward-4"),
        visit("D", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "Admitted", "Resus"),
    ]
    out = {r["patient_id"]: r for r in journeys.clean_journeys(spark.createDataFrame(data, schemas.RAW_VISITS), snap).collect()}
    assert (out["A"]["ward_id"], out["A"]["occupancy_pct"]) == ("W4", Decimal("50.00"))
    assert (out["B"]["ward_id"], out["B"]["occupancy_pct"]) == ("W4", Decimal("50.00"))
    assert (out["C"]["ward_id"], out["C"]["occupancy_pct"]) == (None, Decimal("50.00"))
    assert (out["D"]["ward_id"], out["D"]["occupancy_pct"]) == ("Resus", None)


def test_snapshot_keeps_only_latest_second(spark):
    census = spark.createDataFrame([reading("W1", "a", "s", 10, 1, "2025-04-01 10:00:00"),
                                    reading("W2", "b", "s", 10, 1, "2025-04-01 10:00:01")], schemas.RAW_CENSUS)
    assert [r["ward_id"] for r in snapshot.current_snapshot(census).collect()] == ["W2"]
    assert sorted(r["ward_id"] for r in snapshot.latest_per_ward(census).collect()) == ["W1", "W2"]


def test_quoted_names_do_not_shift_counts(spark):
    # A made-up return file: header, a quoted name with a comma and a doubled quote.
    header = ",".join(schemas.RETURN_FIELDS)
    line = 'MSitAE-APRIL-2025,X1,REGION ,"NORTH, EAST ""A"" TRUST",12,' + ",".join(["0"] * 17)
    lines = spark.createDataFrame([("f.csv", 1, header), ("f.csv", 2, line), ("f.csv", 3, "")], schemas.RETURN_LINES)
    r = parse_return_lines(lines).collect()
    assert len(r) == 1 and r[0]["org_name"] == 'NORTH, EAST "A" TRUST' and r[0]["att_type1"] == "12"
    assert r[0]["parent_org"] == "REGION " and r[0]["other_adm"] == "0"


@pytest.mark.parametrize(
    "period,expected",
    [("MSitAE-APRIL-2025", dt.date(2025, 4, 1)), ("MSitAE-APRIL-2025-v2", dt.date(2025, 4, 1)),
     ("MSitAE-october-2025", dt.date(2025, 10, 1)), ("MSitAE-FOO-2025", None), ("MSitAE-APR-2025", None),
     ("MSitAE--2025", None), ("MSitAE-APRIL", None), ("APRIL-2025", None), (None, None)],
)
def test_parse_period(spark, period, expected):
    assert spark.createDataFrame([(period,)], "p string").select(parse_period("p").alias("d")).first()["d"] == expected


@pytest.mark.parametrize("text,expected", [("12", 12), (" 12 ", 12), ("+7", 7), ("", 0), (None, 0), ("-", 0),
                                           ("1.5", 0), ("1,234", 0), ("2147483648", 0), ("n/a", 0), ("-3", -3)])
def test_lenient_counts(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_int("t").alias("v")).first()["v"] == expected


def test_rejected_reasons_in_order(spark):
    rows = [("MSitAE-APRIL-2025", "TOTAL"), ("MSitAE-APRIL-2025", "Total "), ("MSitAE-APRIL-2025", None),
            ("APRIL-2025", "X"), ("MSitAE-APR-2025", "X"), ("MSitAE-APRIL-2025", "X")]
    land = spark.createDataFrame([("f", i + 2, p, c, *[None] * 20) for i, (p, c) in enumerate(rows)], schemas.RAW_PROVIDER_MONTHS)
    got = [r["reason"] for r in providers.rejected_return_rows(land).orderBy("line_no").collect()]
    assert got == ["totals", "totals", "missing_code", "bad_period", "unknown_period"]
    assert providers.clean_provider_months(land).count() == 1


def test_insert_only_first_delivery_wins(spark):
    first = [visit("A", "2025-04-01 10:00:00", "2025-04-01 11:00:00")]
    later = [visit("A", "2025-04-01 10:00:00", "2025-04-02 11:00:00", discharge="2025-04-01 12:00:00")]
    snap = spark.createDataFrame([], schemas.WARD_SNAPSHOT)
    stored = journeys.clean_journeys(spark.createDataFrame(first, schemas.RAW_VISITS), snap)
    again = journeys.clean_journeys(spark.createDataFrame(first + later, schemas.RAW_VISITS), snap)
    assert insert_only(again, stored, ["journey_key"]).count() == 0
    assert again.first()["discharge_ts"] is None


def test_one_key_twice_in_a_batch_keeps_earliest_ingested(spark):
    rows = [visit("A", "2025-04-01 10:00:00", "2025-04-01 12:00:00", "Left"),
            visit("A", "2025-04-01 10:00:00", "2025-04-01 11:00:00", "Treated")]
    out = journeys.first_versions(journeys.keyed_visits(spark.createDataFrame(rows, schemas.RAW_VISITS))).collect()
    assert len(out) == 1 and out[0]["discharge_reason"] == "Treated"


def test_ward_dimension_type1_rules(spark):
    empty = spark.createDataFrame([], schemas.DIM_WARD)
    s1 = spark.createDataFrame([("W1", "One", "Med", 20, 1, Decimal("5.00"), ts("2025-01-01 00:00:00")),
                                ("W2", "Two", None, None, 1, Decimal("0.00"), ts("2025-01-01 00:00:00"))], schemas.WARD_SNAPSHOT)
    d1 = dimensions.update_dim_ward(empty, s1)
    s2 = spark.createDataFrame([("W1", "One", "Med", 25, 1, Decimal("4.00"), ts("2025-02-01 00:00:00")),
                                ("W3", "Three", "Surg", 10, 1, Decimal("10.00"), ts("2025-02-01 00:00:00"))], schemas.WARD_SNAPSHOT)
    d2 = {r["ward_id"]: tuple(r) for r in dimensions.update_dim_ward(dimensions.update_dim_ward(d1, s2), s2).collect()}
    assert d2["W1"] == (1, "W1", "One", "Med", 25)
    assert d2["W2"] == (2, "W2", "Two", None, None)
    assert d2["W3"] == (3, "W3", "Three", "Surg", 10)
    assert d2["UNK"] == (-1, "UNK", "Unknown", "Unknown", 0)
    s3 = spark.createDataFrame([("W2", "Two", "", 0, 1, Decimal("0.00"), ts("2025-03-01 00:00:00"))], schemas.WARD_SNAPSHOT)
    d3 = {r["ward_id"]: tuple(r) for r in dimensions.update_dim_ward(dimensions.update_dim_ward(d1, s2), s3).collect()}
    assert d3["W2"] == (2, "W2", "Two", None, None)  # null to ''/0 is not a change


def test_organisation_takes_latest_name(spark):
    months = spark.createDataFrame([(dt.date(2025, 4, 1), "A1", "Old", 1, 0, 0, 0, 0),
                                    (dt.date(2025, 5, 1), "a1 ", "New", 1, 0, 0, 0, 0)], schemas.PROVIDER_MONTHS)
    d = dimensions.update_dim_organisation(spark.createDataFrame([], schemas.DIM_ORGANISATION), months).collect()
    assert sorted(tuple(r) for r in d) == [(-1, "UNK", "Unknown"), (1, "A1", "New")]


def test_numbering_over_partitions_matches_a_window(spark, tmp_path):
    df = spark.range(0, 250_000).select((F.col("id") * 7919 % 250_000).alias("v"))
    out = number_rows(df, [F.col("v").asc()], "k", start=10, scratch_dir=str(tmp_path))
    assert out.where(F.col("k") != F.col("v") + 11).count() == 0


def test_upsert_rewrites_only_touched_dates(spark):
    from aeflow.plans import journey_load
    from aeflow.session import new_run_dir
    from aeflow.sources.warehouse import Warehouse

    wh = Warehouse(spark, new_run_dir(spark, "test-upsert"))
    first = [visit("A", "2025-04-01 10:00:00", "2025-04-01 11:00:00"),
             visit("B", "2025-04-02 10:00:00", "2025-04-02 11:00:00", "Left")]
    journey_load.load_clean_journeys_upsert(wh, spark.createDataFrame(first, schemas.RAW_VISITS))
    later = [visit("A", "2025-04-01 10:00:00", "2025-04-03 09:00:00", "Treated", discharge="2025-04-01 12:00:00")]
    for _ in range(2):  # a re-run changes nothing
        journey_load.load_clean_journeys_upsert(wh, spark.createDataFrame(later, schemas.RAW_VISITS))
    rows = {r["patient_id"]: r for r in wh.read("silver.journeys").collect()}
    assert len(rows) == 2 and rows["A"]["mins_total"] == 120 and rows["B"]["discharge_reason"] == "Left"


def test_episode_paths_agree(spark, sf001):
    from aeflow.operators import journey_analytics as ja
    from aeflow.plans import jobs

    j = jobs.clean_journeys_frame(spark, sf001).select("journey_key", "patient_id", "arrival_ts")
    fast = sorted(tuple(r) for r in ja.episodes(j, 72).collect())
    general = sorted(tuple(r) for r in ja._episodes_by_previous_row(j, 72).collect())
    assert fast == general
    assert ja.episodes(j, 6).count() == j.count()


def test_csv_folder_lines_are_numbered_across_blocks(spark, tmp_path):
    from aeflow.sources.returns_csv import read_return_folder

    # Made-up files with quoted commas, an empty line, a Windows line end and no last line end.
    lines = [",".join(schemas.RETURN_FIELDS), 'MSitAE-APRIL-2025,A1,R ,"X, Y TRUST",5', ""] + [f"line {i} é" for i in range(300)]
    (tmp_path / "ae 2025+04.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "ae-2025-05.csv").write_bytes(b"\r\n".join(x.encode() for x in lines[:7]))
    want = sorted([("ae 2025+04.csv", i + 1, x) for i, x in enumerate(lines)] + [("ae-2025-05.csv", i + 1, x) for i, x in enumerate(lines[:7])])
    assert sorted(map(tuple, read_return_folder(spark, str(tmp_path)).collect())) == want
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # so that blocks begin within lines
    try:
        small = read_return_folder(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        assert sorted(map(tuple, small.collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_line_with_many_fields_does_not_stop_the_load(spark):
    from aeflow.sources.returns_csv import parse_return_lines

    # Made-up lines: one has 84 fields, one 21,000, one has quoted commas and fields in excess.
    quoted = 'd,"x,""y"", z",' + ",".join(map(str, range(40)))
    rows = [("f.csv", i + 2, x) for i, x in enumerate([",".join(["a"] * 84), ",".join(["b"] * 22), "c," * 21_000, quoted])]
    got = parse_return_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    assert sorted(r[2] for r in got) == ["a", "b", "c", "d"]
    last = next(tuple(r) for r in got if r[2] == "d")
    assert last[3] == 'x,"y", z' and last[4:] == tuple(map(str, range(20)))
