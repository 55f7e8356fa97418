"""Damaged provider lines are recovered only where the files leave one answer."""

import datetime as dt

from aeflow import schemas
from aeflow.operators.return_repair import repaired_returns
from aeflow.sources.returns_csv import parse_return_lines

APRIL = dt.date(2025, 4, 1)


def _line(code, name, counts=(), period="MSitAE-APRIL-2025"):
    """A made-up line: the counts given by field, 1 in all others."""
    values = dict.fromkeys(schemas.COUNT_FIELDS, "1") | dict(counts)
    return ",".join([period, code, "REGION", name, *values.values()])


def _total(lines, **counts):
    return _line("Total ", "TOTAL", dict.fromkeys(schemas.COUNT_FIELDS, str(lines)) | counts, period="TOTAL")


def _repaired(spark, **files):
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(["header", *lines], start=1)]
    out = repaired_returns(parse_return_lines(spark.createDataFrame(rows, schemas.RETURN_LINES)))
    return {(r["file_name"], r["line_no"]): r for r in out.collect()}


def test_fields_come_from_other_lines_and_totals(spark):
    rows = _repaired(
        spark,
        a=[
            _line("rab ", "ONE", {"att_type1": '"1,234"'}),
            _line("", "TWO", {"att_type1": "n/a"}, period="MSitAE-APR-2025"),
            _line("", "TWO", {"att_type1": "n/a"}, period="MSitAE-APR-2025"),
            _total(2, att_type1='"1,300"'),
        ],
        b=[_line("RTW", "TWO", {"adm_type1": "-"}), _line("RAB", "ONE", {"adm_type1": ""}), _total(2)],
    )
    assert len(rows) == 4  # a line that is repeated counts once, totals lines not at all
    one, two = rows["a", 2], rows["a", 3]
    assert (one["org_code"], one["attendances"], one["repaired"]) == ("RAB", 1234, ["attendances"])
    assert (two["period"], two["org_code"], two["attendances"]) == (APRIL, "RTW", 66)
    assert two["repaired"] == ["period", "org_code", "attendances"]
    # Two unreadable counts in one column leave more than one answer.
    assert [(rows["b", n]["admissions"], rows["b", n]["repaired"]) for n in (2, 3)] == [(None, [])] * 2


def test_untrusted_totals_repair_nothing(spark):
    damaged = _line("RAB", "ONE", {"att_type1": "n/a"})
    rows = _repaired(
        spark,
        other_column_differs=[damaged, _total(1, adm_other="9")],
        two_totals=[damaged, _total(1), _total(1, att_type1="5")],
        no_totals=[damaged],
        negative=[damaged, _line("RTW", "TWO", {"att_type1": "7"}), _total(2)],
        fine=[damaged, _total(1, att_type1="0")],
    )
    assert {f: r["attendances"] for (f, n), r in rows.items() if n == 2} == {
        "other_column_differs": None, "two_totals": None, "no_totals": None, "negative": None, "fine": 0,
    }


def test_ambiguous_names_and_periods_stay_null(spark):
    rows = _repaired(
        spark,
        a=[_line("", "ONE", period=""), _line("RAB", "ONE"), _line("RTW", "ONE", period="MSitAE-MAY-2025"), _line("", "")],
    )
    assert (rows["a", 2]["period"], rows["a", 2]["org_code"], rows["a", 2]["repaired"]) == (None, None, [])
    assert (rows["a", 5]["org_name"], rows["a", 5]["org_code"]) == (None, None)
