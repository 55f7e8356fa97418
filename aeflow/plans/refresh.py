"""Hourly incremental refresh: one cycle per clock hour of ingestion.

``run_cycle`` is what the scheduler calls each hour: land what was newly delivered,
rebuild the snapshot, insert the new journeys, update the ward dimension, append new facts
and bring the dashboard's summary up to date. A ledger says how many rows of each hour were
carried through. Hours that have more rows now, because readings or visits came late, are
landed again in place of what was landed of them before. The ledger is written last, so a
cycle that was stopped anywhere heals when it, or any later cycle, is run.

``replay`` stores, in one set-based pass, the tables that running every cycle in order
leaves behind. The cycle-by-cycle state it needs (the snapshot time each cycle saw, the
cycle in which each ward first appeared) is keyed by hour and ward, so it is bounded by
the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow import schemas
from aeflow.functions import micros_since_epoch, norm_code, ward_from_location
from aeflow.operators import dimensions, facts, journeys, kpis, merge, snapshot
from aeflow.plans import journey_load
from aeflow.sources import raw
from aeflow.sources.landing import land_census, land_visits
from aeflow.sources.warehouse import Warehouse

_HOUR_US = 3_600_000_000
# The cycle that comes after all others: it also loads the rows without a time.
LAST_CYCLE = dt.datetime(9999, 12, 31)
_NTZ = T.TimestampNTZType()
# Rows of each feed and hour that were carried through, and the cycle that did it.
LEDGER = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("hour", _NTZ), T.StructField("n", T.LongType()), T.StructField("cycle", _NTZ)]
)


def hour_floor(ts) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_since_epoch(c), F.lit(_HOUR_US)), c)


def _ntz(time: dt.datetime) -> Column:
    return F.lit(time).cast("timestamp_ntz")


def cycle_of(time: str) -> Column:
    """The clock hour of a time, or the last cycle if it is unknown."""
    return F.coalesce(hour_floor(time), _ntz(LAST_CYCLE))


# --- operational cycle -------------------------------------------------------------


def _delivery(hour: Column) -> Column:
    return F.date_format(hour, "yyyy-MM-dd-HH")


def _of_hours(rows: DataFrame, time: str, hours: list[dt.datetime]) -> DataFrame:
    """Rows of a feed that belong to these hours; the scan skips all earlier and later ones."""
    known = [h for h in hours if h != LAST_CYCLE]
    wanted = F.col(time).isNull() if LAST_CYCLE in hours else F.lit(False)
    if known:
        near = (F.col(time) >= _ntz(min(known))) & (F.col(time) < _ntz(max(known) + dt.timedelta(hours=1)))
        wanted = wanted | (near & hour_floor(time).isin([_ntz(h) for h in known]))
    return rows.where(wanted)


def last_cycle_run(wh: Warehouse) -> dt.datetime | None:
    """The latest cycle that was carried through."""
    return wh.folder("control/ledger").read(LEDGER).agg(F.max("cycle")).first()[0]


def run_cycle(spark: SparkSession, source_dir: str, wh: Warehouse, hour: dt.datetime) -> None:
    """Run the cycle of ``hour`` (its start): land, snapshot, clean, dimension, fact, summary.

    It takes every hour up to this one, or up to the latest cycle run, that has more rows
    than were carried through before, and changes nothing if there is none. Rows without a
    time come with ``LAST_CYCLE``, which may be run again at any time, and with every cycle
    after it.
    """
    ledger = wh.folder("control/ledger")
    done = ledger.read(LEDGER)
    upto = max(hour, last_cycle_run(wh) or hour)
    feeds = {"visits": (raw.read_visits(spark, source_dir), "ingested_ts"), "census": (raw.read_census(spark, source_dir), "updated_ts")}
    counts = [rows.groupBy(F.lit(f).alias("feed"), cycle_of(time).alias("hour")).agg(F.count("*").alias("n")) for f, (rows, time) in feeds.items()]
    grown = counts[0].union(counts[1]).where(F.col("hour") <= _ntz(upto)).join(done, ["feed", "hour", "n"], "left_anti")
    grown = [(r["feed"], r["hour"], r["n"], upto) for r in grown.collect()]  # hours of the calendar
    if not grown:
        return
    hours = {feed: [h for f, h, _, _ in grown if f == feed] for feed in feeds}
    if hours["census"]:
        land_census(wh, _of_hours(*feeds["census"], hours["census"]), delivery=_delivery(cycle_of("updated_ts")))
    # The newest reading lies in the newest delivery that has a time.
    deliveries = wh.read("bronze.ward_census").where(F.col("delivery") < f"{LAST_CYCLE:%Y}")
    newest = deliveries.agg(F.max("delivery")).first()[0]
    journey_load.load_ward_snapshot(wh, deliveries.where(F.col("delivery") == F.lit(newest)))
    journey_load.load_dim_ward(wh)
    if hours["visits"]:
        land_visits(wh, _of_hours(*feeds["visits"], hours["visits"]), delivery=_delivery(cycle_of("ingested_ts")))
        names = [f"{h:%Y-%m-%d-%H}" for h in hours["visits"]]
        batch = wh.read("bronze.journeys").where(F.col("delivery").isin(names))
        dates = journey_load.arrival_dates(batch)
        journey_load.load_clean_journeys(wh, batch, dates)
        journey_load.load_fact_journey(wh, dates)
        journey_load.load_journey_summary(wh, dates)
    added = spark.createDataFrame(grown, LEDGER)
    ledger.replace(done.join(F.broadcast(added), ["feed", "hour"], "left_anti").select(*LEDGER.names).union(added).coalesce(1))


def cycle_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cycles that have visits to load, one row each; ``LAST_CYCLE`` among them if some lack an ingestion time."""
    return raw.read_visits(spark, source_dir).select(cycle_of("ingested_ts").alias("hour_start")).distinct()


def run_cycles(spark: SparkSession, source_dir: str, wh: Warehouse, hours: list[dt.datetime]) -> None:
    """Run cycles in ascending order from the first that was not carried through.

    If all of them were, one more run takes what has come late since.
    """
    last = last_cycle_run(wh)
    for h in [h for h in sorted(hours) if last is None or h > last] or hours[-1:]:
        run_cycle(spark, source_dir, wh, h)


# --- set-based replay ---------------------------------------------------------------


def _snapshot_times(cycles: DataFrame, census: DataFrame) -> DataFrame:
    """(hour_start, snap_ts): the latest reading time before each cycle's hour end."""
    c = census.where(F.col("updated_ts").isNotNull())
    buckets = c.groupBy(hour_floor("updated_ts").alias("h")).agg(F.max("updated_ts").alias("m"))
    rows = cycles.select(F.col("hour_start").alias("h"), F.lit(None).cast("timestamp_ntz").alias("m"), F.lit(1).alias("side"))
    rows = rows.unionByName(buckets.select("h", "m", F.lit(0).alias("side")))
    # One ordered pass over hours (cycles plus reading hours), bounded by the calendar.
    w = Window.orderBy("h", "side").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("snap_ts", F.last("m", ignorenulls=True).over(w)).where(F.col("side") == 1)
    return out.select(F.col("h").alias("hour_start"), "snap_ts")


def _kept(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    folder = wh.folder(f"control/{name}")
    folder.replace(rows)
    return folder.read(rows.schema)


def _wards_after_all_cycles(snaps: DataFrame) -> DataFrame:
    """(ward_key, ward_id, attributes, first_hour) from every snapshot that some cycle saw.

    Wards are numbered by the first cycle whose snapshot held them, then by id. A ward keeps
    the attributes of the last snapshot in which they changed; null, '' and 0 are no change.
    """
    by_time = Window.partitionBy("ward_id").orderBy("snap_ts")
    now = F.struct(*[F.coalesce(c, F.lit(null_as)).alias(c) for c, null_as in dimensions.WARD_ATTRS.items()])
    changed = ~F.lag("now").over(by_time).eqNullSafe(F.col("now"))
    wards = snaps.withColumn("now", now).withColumn("changed", changed).groupBy("ward_id").agg(
        F.min("first_hour").alias("first_hour"),
        F.max_by(F.struct(*dimensions.WARD_ATTRS), F.when(F.col("changed"), F.col("snap_ts"))).alias("last"),
    )
    wards = merge.number_rows(wards, [F.col("first_hour").asc(), F.col("ward_id").asc()], "ward_key")
    return wards.select("ward_key", "ward_id", "last.*", "first_hour")


def replay(wh: Warehouse, visits: DataFrame, census: DataFrame) -> None:
    """Store the snapshot, clean journeys, ward dimension, fact and summary that every hourly
    cycle, run in ascending order, leaves in an empty warehouse."""
    cycles = _kept(wh, "snapshot_times", _snapshot_times(visits.select(cycle_of("ingested_ts").alias("hour_start")).distinct(), census))
    seen = cycles.where("snap_ts is not null").groupBy("snap_ts").agg(F.min("hour_start").alias("first_hour"))

    # Readings of every snapshot some cycle saw, one per (time, ward).
    norm = snapshot.normalise_census(census.where("updated_ts is not null and ward_id is not null"))
    snaps = norm.join(seen.withColumnRenamed("snap_ts", "updated_ts"), "updated_ts")
    snaps = snapshot.with_occupancy(snapshot.one_reading_per(snaps, ["updated_ts", "ward_id", "first_hour"]))
    snaps = _kept(wh, "snapshots", snaps.withColumnRenamed("updated_ts", "snap_ts"))
    last = snaps.where(F.col("snap_ts") == snaps.select(F.max("snap_ts")).scalar())
    wh.write(last.withColumnRenamed("snap_ts", "updated_ts"), "silver.ward_snapshot", load_name="ward_snapshot")
    wards = _kept(wh, "wards", _wards_after_all_cycles(snaps))
    unknown = dimensions.unknown_ward(wh.spark)
    wh.write(wards.drop("first_hour").select(*unknown.columns).union(unknown), "gold.dim_ward", load_name="dim_ward")

    # Each key's first delivery, loaded in the hour of its ingestion with that cycle's snapshot.
    chosen = journeys.first_versions(journeys.keyed_visits(visits)).withColumn("hour_start", cycle_of("ingested_ts"))
    seen = chosen.join(cycles, "hour_start", "left").withColumn("_ward", norm_code(ward_from_location("location")))
    seen = seen.join(snaps.select("snap_ts", F.col("ward_id").alias("_ward"), "occupancy_pct"), ["snap_ts", "_ward"], "left")
    # Rows are clustered by date before keys and waits make them longer.
    seen = seen.select(*journeys.RAW_COLUMNS, "occupancy_pct", F.to_date("arrival_ts").alias("arrival_date")).hint("rebalance", "arrival_date")
    clean = journeys.with_admitting_ward(journeys.with_stage_waits(seen)).withColumn("journey_key", journeys.journey_key())
    wh.write(clean, "silver.journeys", load_name="clean_journeys", clustered=True)

    # A ward's key exists from the cycle that first saw it; earlier loads got -1.
    clean = wh.read("silver.journeys").withColumns({"_ward": norm_code("ward_id"), "_hour": cycle_of("ingested_ts")})
    clean = clean.join(wards.select(F.col("ward_id").alias("_ward"), "ward_key", "first_hour"), "_ward", "left")
    known = F.col("first_hour") <= F.col("_hour")
    clean = clean.withColumn("ward_key", F.when(known, F.col("ward_key")).otherwise(-1).cast("int"))
    wh.write(facts.with_date_time_keys(clean), "gold.fact_journey", load_name="fact_journey", clustered=True)
    wh.write(kpis.journey_summary(wh.read("gold.fact_journey")), "gold.journey_summary", load_name="journey_summary")
