"""Every job that has reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from aeflow.plans import jobs, sql
from tests.support import assert_same_rows, duck

JOBS_WITH_SQL = [n for n in sql.names() if hasattr(jobs, n)]
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    source = os.path.join(data_root, dataset)
    if not os.path.isdir(source):
        pytest.skip(f"{dataset} not present")
    want = duck(source).sql(sql.render(name)).fetchall()
    got = getattr(jobs, name)(spark, source)
    assert_same_rows(got, want)
