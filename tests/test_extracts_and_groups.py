"""The research extract keeps its promise, and peer groups add up to the national totals."""

import os

import pytest
from pyspark.sql import functions as F

from aeflow.operators import deidentify
from aeflow.plans import jobs, sql
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_extract_has_the_journeys_of_frequent_traits(spark, data_root, dataset):
    source = os.path.join(data_root, dataset)
    if not os.path.isdir(source):
        pytest.skip(f"{dataset} not present")
    extract = jobs.deidentified_extract(spark, source, b"a key made up for this test")
    assert_same_rows(extract.drop("patient_ref"), duck(source).sql(sql.render("deidentified_journeys")).fetchall())
    fewest = extract.groupBy(*deidentify.TRAITS).agg(F.countDistinct("patient_ref").alias("n")).agg(F.min("n")).first()[0]
    assert fewest is None or fewest >= 5


def test_references_follow_patient_and_key_and_stay_out_of_the_plan(spark):
    ids = spark.createDataFrame([("a",), ("A",), ("a ",), ("a",), (None,)], "patient_id string")
    refs = lambda key: [r[0] for r in ids.select(deidentify.keyed_reference(key)("patient_id")).collect()]
    one, again, other = refs(b"key one"), refs(b"key one"), refs(b"key two")
    assert one == again and one[0] == one[3] and one[4] is None
    assert len(set(one)) == 4 and not set(one[:4]) & set(other[:4])
    plan = ids.select(deidentify.keyed_reference(b"key one")("patient_id"))._jdf.queryExecution().toString()
    assert "key one" not in plan


def test_peer_groups_add_up_to_the_national_totals(spark, sf001):
    groups = jobs.breach_by_provider_peer_group(spark, sf001).collect()
    codes = [(r["period"], c) for r in groups for c in r["org_codes"]]
    assert len(codes) == len(set(codes))
    for month in jobs.national_monthly_totals(spark, sf001).collect():
        rows = [r for r in groups if r["period"] == month["period"]]
        assert [sum(r[c] for r in rows) for c in ("attendances", "over_4h")] == [month["attendances"], month["over_4h"]]
