"""Small hand-built raw inputs written as Parquet source folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from aeflow import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def visit(pid, arrival, ingested, reason="Treated", location="Majors", triage=None, doctor=None, dta=None, ward=None, discharge=None):
    return (pid, ts(arrival) if arrival else None, ts(triage) if triage else None, ts(doctor) if doctor else None,
            ts(dta) if dta else None, ts(ward) if ward else None, ts(discharge) if discharge else None,
            reason, location, ts(ingested) if ingested else None)


def reading(ward, name, spec, total, occupied, at):
    return (ward, name, spec, total, occupied, ts(at) if at else None)


def write_source(spark, visits=(), census=(), lines=()) -> str:
    """A fresh folder holding ae_visits, ward_census and return_lines Parquet files."""
    root = tempfile.mkdtemp(prefix="aeflow-src-")
    for name, rows, schema in (
        ("ae_visits", visits, schemas.RAW_VISITS),
        ("ward_census", census, schemas.RAW_CENSUS),
        ("return_lines", lines, schemas.RETURN_LINES),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
