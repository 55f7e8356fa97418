"""Visit cleaning: keys, version choice, stage waits, breach flag and ward occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import (
    is_reason,
    minute_boundaries,
    norm_code,
    round_to_second,
    ward_from_location,
)
from aeflow.operators.merge import insert_only
from aeflow.operators.ordering import By, asc, desc, keep_first

FOUR_HOURS_MINUTES = 240

RAW_COLUMNS = schemas.names(schemas.RAW_VISITS)

# Which delivery of a visit wins: earliest ingestion, then earliest event times,
# then smallest reason and location, nulls last each time.
FIRST_VERSION_ORDER = [
    asc("ingested_ts"),
    asc("triage_ts"),
    asc("doctor_ts"),
    asc("dta_ts"),
    asc("ward_ts"),
    asc("discharge_ts"),
    asc("discharge_reason"),
    asc("location"),
]
# The true-upsert alternative: latest ingestion wins, same tie order after it.
LATEST_VERSION_ORDER = [desc("ingested_ts"), *FIRST_VERSION_ORDER[1:]]


def round_event_times(visits: DataFrame) -> DataFrame:
    """The six event times rounded to whole seconds, halves up; ingestion time untouched."""
    return visits.withColumns({c: round_to_second(c) for c in schemas.EVENT_TIMES})


def journey_key(patient_id="patient_id", arrival="arrival_ts"):
    """``<patient id>_<arrival as yyyyMMddHHmmss>``."""
    p = F.col(patient_id) if isinstance(patient_id, str) else patient_id
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.concat(p, F.lit("_"), F.date_format(a, "yyyyMMddHHmmss"))


def keyed_visits(visits: DataFrame) -> DataFrame:
    """Raw visits with rounded times and a journey key; rows without arrival dropped."""
    # Filter before rounding (rounding keeps nulls as nulls) so the test reaches the scan.
    present = visits.where(F.col("arrival_ts").isNotNull() & F.col("patient_id").isNotNull())
    return round_event_times(present).withColumn("journey_key", journey_key())


def _one_version(keyed: DataFrame, order: list[By]) -> DataFrame:
    """The first row of each journey in this order.

    Patient and arrival make up the key. Rows are grouped by these two, so that the long
    key, which repeats them, is not shuffled but worked out again.
    """
    chosen = keep_first(keyed, ["patient_id", "arrival_ts"], order, keep=RAW_COLUMNS[2:])
    return chosen.select(journey_key().alias("journey_key"), *RAW_COLUMNS)


def first_versions(keyed: DataFrame) -> DataFrame:
    """One row per journey key: its first delivery (insert-only semantics)."""
    return _one_version(keyed, FIRST_VERSION_ORDER)


def latest_versions(keyed: DataFrame) -> DataFrame:
    """One row per journey key: its latest delivery (upsert semantics)."""
    return _one_version(keyed, LATEST_VERSION_ORDER)


def _one_version_by_arrival(visits: DataFrame, order: list[By]) -> DataFrame:
    """The first row of each journey in this order, clustered and sorted by arrival.

    A range of arrivals holds all deliveries of its visits and few dates. One shuffle therefore
    serves both the choice and a write by date, and times close together take less room.
    """
    rows = keyed_visits(visits).select(*RAW_COLUMNS).repartitionByRange("arrival_ts", "patient_id")
    chosen = keep_first(rows, ["arrival_ts", "patient_id"], order, keep=RAW_COLUMNS[2:])
    return chosen.withColumn("journey_key", journey_key())


def with_stage_waits(df: DataFrame) -> DataFrame:
    """Minute-boundary waits of the four stages and the total, plus the breach flag."""
    waits = {f"mins_{name}": minute_boundaries(a, b) for name, a, b in schemas.STAGES}
    waits["mins_total"] = minute_boundaries("arrival_ts", "discharge_ts")
    out = df.withColumns(waits)
    return out.withColumn(
        "breached_4h", F.when(F.col("mins_total") > FOUR_HOURS_MINUTES, 1).otherwise(0).cast("int")
    )


def with_admitting_ward(df: DataFrame) -> DataFrame:
    """``ward_id``: the rewritten location for admitted visits, null otherwise."""
    return df.withColumn(
        "ward_id", F.when(is_reason("discharge_reason", "Admitted"), ward_from_location("location"))
    )


def with_snapshot_occupancy(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Occupancy of the snapshot ward named by the rewritten location, for every reason.

    The snapshot holds one row per ward, so this left join never adds rows.
    """
    side = snapshot.select(F.col("ward_id").alias("_sw"), F.col("occupancy_pct"))
    k = norm_code(ward_from_location("location"))
    return df.withColumn("_loc_ward", k).join(side, F.col("_loc_ward") == F.col("_sw"), "left").drop("_loc_ward", "_sw")


def derive_journeys(chosen: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Clean journey rows from one chosen delivery per key, with ``arrival_date`` and the
    delivery's ``ingested_ts``."""
    out = with_snapshot_occupancy(with_admitting_ward(with_stage_waits(chosen)), snapshot)
    return out.select(*schemas.names(schemas.CLEAN_JOURNEYS), F.to_date("arrival_ts").alias("arrival_date"), "ingested_ts")


def clean_journeys(visits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """All clean journeys of a batch of raw visits, first delivery winning."""
    return derive_journeys(first_versions(keyed_visits(visits)), snapshot)


def new_journeys_by_date(visits: DataFrame, snapshot: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Clean journeys of a batch that ``stored`` does not hold yet, clustered by arrival date.

    Patient and arrival make up the key, by which the deliveries were grouped: looking for
    stored journeys by these two moves no delivery again. Rows are clustered before keys and
    waits make them longer.
    """
    if stored is None:
        return derive_journeys(_one_version_by_arrival(visits, FIRST_VERSION_ORDER), snapshot)
    chosen = insert_only(first_versions(keyed_visits(visits)), stored, ["patient_id", "arrival_ts"])
    chosen = chosen.select(*RAW_COLUMNS, F.to_date("arrival_ts").alias("_date")).hint("rebalance", "_date")
    return derive_journeys(chosen.withColumn("journey_key", journey_key()), snapshot)


def upsert_journeys(visits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """All clean journeys of a batch of raw visits, latest delivery winning, clustered by arrival date."""
    return derive_journeys(_one_version_by_arrival(visits, LATEST_VERSION_ORDER), snapshot)


def latest_of_both(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One clean row per journey key: the latest delivery, the stored row where they are the same."""
    both = stored.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    return keep_first(both, ["journey_key"], [*LATEST_VERSION_ORDER, asc("_new")]).drop("_new")


def _replicate(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks that
    are spread over tasks before they are expanded."""
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
    chunks = chunks.withColumn("_size", F.least(F.lit(chunk), n - F.col("_chunk") * chunk))
    chunks = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col][:1])
    out = chunks.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
    return out.drop("_chunk", "_size", "_i", count_col)


def _repeated(keyed: DataFrame) -> DataFrame:
    """Deliveries of visits that came more than once.

    Visits are told apart by a 64-bit hash, so a few that came once may be among them.
    """
    hashed = keyed.select(*RAW_COLUMNS, F.xxhash64("patient_id", "arrival_ts").alias("_visit"))
    counts = hashed.groupBy("_visit").agg(F.count(F.lit(1)).alias("_n"))
    repeated = hashed.join(counts.where("_n > 1"), "_visit", "left_semi").drop("_visit")
    return repeated.withColumn("journey_key", journey_key())


def visit_rejects(visits: DataFrame) -> DataFrame:
    """Raw rows that do not become clean journeys, with the reason for each.

    ``missing_arrival`` when the arrival is null; ``repeat`` when the row equals
    the chosen delivery of its key in all ten columns; ``superseded`` otherwise.
    Only visits that came more than once are compared with their chosen delivery. Exact
    copies are counted map-side before any row is expanded again.
    """
    r = round_event_times(visits)
    missing = r.where(F.col("arrival_ts").isNull() | F.col("patient_id").isNull()).select(
        journey_key().alias("journey_key"), "patient_id", "ingested_ts", F.lit("missing_arrival").alias("reason")
    )
    keyed = _repeated(keyed_visits(visits))
    groups = keyed.groupBy("journey_key", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    chosen = first_versions(keyed).select("journey_key", *[F.col(c).alias(f"_c_{c}") for c in RAW_COLUMNS])
    j = groups.join(chosen, "journey_key")
    same = F.lit(True)
    for c in RAW_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    j = j.withColumn("_same", same)
    extra = j.withColumn("_n", F.when(F.col("_same"), F.col("_copies") - 1).otherwise(F.col("_copies")))
    extra = extra.where(F.col("_n") > 0).select(
        "journey_key",
        "patient_id",
        "ingested_ts",
        F.when(F.col("_same"), F.lit("repeat")).otherwise(F.lit("superseded")).alias("reason"),
        "_n",
    )
    return missing.unionByName(_replicate(extra, "_n"))


def duplicate_journey_keys(visits: DataFrame) -> DataFrame:
    """Journey keys delivered more than once: rows, distinct versions, first and last ingestion."""
    keyed = keyed_visits(visits)
    versions = keyed.groupBy("journey_key", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy("journey_key").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_ts").alias("first_ingested"),
        F.max("ingested_ts").alias("last_ingested"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        "journey_key", F.col("row_count").cast("long"), F.col("versions").cast("long"), "first_ingested", "last_ingested"
    )


def journey_corrections(visits: DataFrame) -> DataFrame:
    """Keys whose latest delivery differs from the first-loaded one (ignored by insert-only loads)."""
    keyed = keyed_visits(visits)
    first = first_versions(keyed).alias("f")
    latest = latest_versions(keyed).alias("l")
    versions = keyed.groupBy("journey_key", *RAW_COLUMNS).agg(F.lit(1).alias("_v")).groupBy("journey_key").agg(
        F.count(F.lit(1)).cast("long").alias("versions")
    )
    compared = schemas.EVENT_TIMES + ["discharge_reason", "location"]
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"f.{c}").eqNullSafe(F.col(f"l.{c}"))
    j = first.join(latest, "journey_key").where(differs)
    return j.join(versions, "journey_key").select(
        "journey_key",
        "versions",
        F.col("f.discharge_ts").alias("first_discharge_ts"),
        F.col("l.discharge_ts").alias("latest_discharge_ts"),
        F.col("f.discharge_reason").alias("first_reason"),
        F.col("l.discharge_reason").alias("latest_reason"),
    )
