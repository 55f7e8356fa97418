"""Landing loads: add delivered batches to the raw tables, all rows or none.

Every batch is a delivery with a name. Landing a delivery again replaces it, so a load that
was stopped can be repeated without doubling rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import round_to_second
from aeflow.sources.warehouse import ValidationError, Warehouse

# Stored text limits of the raw tables (characters).
VISIT_TEXT_LIMITS = {"discharge_reason": 100, "location": 255}
CENSUS_TEXT_LIMITS = {"ward_id": 50, "ward_name": 100, "specialty": 100}


def _load_time(load_time) -> F.Column:
    t = load_time or _dt.datetime.now().replace(microsecond=0)
    return F.lit(t).cast("timestamp_ntz")


def conform_visits(batch: DataFrame, load_time=None) -> DataFrame:
    """Cast a batch to the raw visit schema; event times rounded to whole seconds.

    ``ingested_ts`` keeps its fraction; a batch without the column gets the load time.
    """
    if "ingested_ts" not in batch.columns:
        batch = batch.withColumn("ingested_ts", _load_time(load_time))
    cols = []
    for f in schemas.RAW_VISITS.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in schemas.EVENT_TIMES:
            c = round_to_second(c)
        cols.append(c.alias(f.name))
    return batch.select(*cols)


def conform_census(batch: DataFrame, load_time=None) -> DataFrame:
    """Cast a batch to the raw census schema; one load time when ``updated_ts`` is absent."""
    if "updated_ts" not in batch.columns:
        batch = batch.withColumn("updated_ts", _load_time(load_time))
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW_CENSUS.fields])


def _check_batch(batch: DataFrame, required: str, limits: dict[str, int], what: str) -> None:
    aggs = [F.count_if(F.col(required).isNull()).alias("_null")]
    aggs += [F.count_if(F.length(c) > n).alias(f"_long_{c}") for c, n in limits.items()]
    row = batch.agg(*aggs).first()
    problems = []
    if row["_null"]:
        problems.append(f"{row['_null']} rows without {required}")
    problems += [f"{row[f'_long_{c}']} values of {c} over {n} characters" for c, n in limits.items() if row[f"_long_{c}"]]
    if problems:
        raise ValidationError(f"{what} batch rejected: " + "; ".join(problems))


def _land(wh: Warehouse, batch: DataFrame, delivery: Column | str | None, table: str, load_name: str) -> int:
    if not isinstance(delivery, Column):
        delivery = F.lit(delivery or f"batch-{uuid.uuid4().hex}")
    return wh.write(batch.withColumn("delivery", delivery), table, mode="replace_partitions", load_name=load_name)


def land_visits(wh: Warehouse, batch: DataFrame, load_time=None, delivery: Column | str | None = None) -> int:
    """Validate a visit batch and add it to the raw visit table (repeats stay).

    ``delivery`` names the batch, or gives each row's delivery; without it the batch is new.
    """
    conformed = conform_visits(batch, load_time)
    _check_batch(conformed, "patient_id", VISIT_TEXT_LIMITS, "visit")
    return _land(wh, conformed, delivery, "bronze.journeys", "raw_visits")


def land_census(wh: Warehouse, batch: DataFrame, load_time=None, delivery: Column | str | None = None) -> int:
    """Validate a census batch and add it to the raw census table (values unchanged)."""
    conformed = conform_census(batch, load_time)
    _check_batch(conformed, "ward_id", CENSUS_TEXT_LIMITS, "census")
    return _land(wh, conformed, delivery, "bronze.ward_census", "raw_census")
