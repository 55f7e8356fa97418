"""Provider files read as a stream."""

import os

from aeflow.operators import providers
from aeflow.session import new_run_dir
from aeflow.streaming.providers import stream_provider_files


def test_a_batch_is_parsed_once_for_both_tables(spark, monkeypatch):
    run = new_run_dir(spark, "test-returns").removeprefix("file:")
    os.makedirs(f"{run}/incoming")
    for name in ("a", "b"):  # made-up returns: a header, a trust and the totals
        with open(f"{run}/incoming/{name}.csv", "w") as f:
            f.write("header\n" + "".join(f"MSitAE-JANUARY-2024,{code},REGION,TRUST{',1' * 18}\n" for code in ("R01", "TOTAL")))
    kept, clean = [], providers.clean_provider_months
    monkeypatch.setattr(providers, "clean_provider_months", lambda rows, **how: kept.append(rows.storageLevel.useMemory) or clean(rows, **how))
    months = stream_provider_files(spark, f"{run}/incoming", f"{run}/out", f"{run}/ckpt")
    assert sorted((r["file_name"], r["line_no"], r["org_code"]) for r in months.collect()) == [("a.csv", 2, "R01"), ("b.csv", 2, "R01")]
    assert spark.read.parquet(f"{run}/out/rejected_return_rows").count() == 2
    assert kept == [True, True]
