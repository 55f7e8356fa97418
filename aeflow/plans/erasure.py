"""Erasing patients from the stored tables, for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.sources.warehouse import ERASED_PATIENTS, TABLES, Warehouse, names_patients, patient_hash


def erase_patients(wh: Warehouse, patients: DataFrame) -> list[str]:
    """Remove patients from every table that names them, and refuse their rows from now on.

    ``patients`` has their ids in ``patient_id``, which are compared exactly; ids that occur
    nowhere do no harm. They are put on the warehouse's list of erased patients first, by hash.
    Every write leaves out whom it lists, so no later load brings them back, and a run after a
    stop completes the erasure. Tables that hold none of them are not rewritten. Summaries
    without patient ids keep their counts until a load brings them up to date.

    Returns the folders of replaced versions, which still hold the patients' rows. Delete them
    once no reader has them open: the library only deletes what it wrote in the same run.
    """
    erased = wh.folder("control/erased_patients")
    named = patients.where("patient_id is not null").select(patient_hash(patients).alias("patient_hash"))
    new = named.distinct().join(wh.erased_patients(), "patient_hash", "left_anti")
    if not new.isEmpty():
        erased.replace(wh.erased_patients().union(new).select(*ERASED_PATIENTS.names))
    left_over = []
    for table in filter(names_patients, TABLES):
        if not wh.exists(table):
            continue
        rows = wh.read(table)
        if not rows.join(wh.erased_patients(), patient_hash(rows) == F.col("patient_hash"), "left_semi").isEmpty():
            wh.write(rows, table, load_name=f"erase from {table}", clustered=True)
        left_over += wh.left_over(table)
    return left_over
