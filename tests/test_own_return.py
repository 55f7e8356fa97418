"""The department's return files are read back by the provider load."""

from aeflow.operators import own_return, providers
from aeflow.plans import jobs
from aeflow.sources.returns_csv import parse_return_lines, read_return_folder


def test_files_load_as_provider_months(spark, sf001, tmp_path):
    months = jobs.own_monthly_return(spark, sf001, f"{tmp_path}/own", "X1", 'A&E, "CITY"', "NORTH").collect()
    lines = read_return_folder(spark, f"{tmp_path}/own")
    assert lines.select("file_name").distinct().count() == len(months) == 12 and lines.count() == 36
    landed = parse_return_lines(lines)
    back = {r["period"]: r for r in landed.where("org_code != 'TOTAL'").collect()}
    loaded = providers.clean_provider_months(landed).collect()
    assert all(r["org_name"] == 'A&E, "CITY"' and r["org_code"] == "X1" for r in loaded)
    assert sorted(tuple(r)[3:] for r in loaded) == sorted(tuple(r[c] for c in own_return.COUNTS) for r in months)
    assert all(back[r["period"]]["adm_other"] == "0" for r in months)
