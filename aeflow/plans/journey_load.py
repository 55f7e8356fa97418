"""The journey flow: land, snapshot, clean journeys, ward dimension, journey fact, summary.

Each load reads stored tables and writes one table, which it validates before the table
changes. Running a load twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions import round_to_second
from aeflow.operators import dimensions, facts, journeys, kpis, merge, snapshot
from aeflow.sources.landing import land_census, land_visits
from aeflow.sources.warehouse import Warehouse


def load_ward_snapshot(wh: Warehouse, census: DataFrame | None = None) -> int:
    """Replace the clean snapshot with the readings at the latest reading time."""
    census = wh.read("bronze.ward_census") if census is None else census
    return wh.write(snapshot.current_snapshot(census), "silver.ward_snapshot", load_name="ward_snapshot")


def arrival_dates(visits: DataFrame) -> list[dt.date]:
    """The arrival dates of a raw batch; no more than the calendar has."""
    dates = visits.select(F.to_date(round_to_second("arrival_ts")).alias("d")).where("d is not null").distinct()
    return sorted(r["d"] for r in dates.collect())


def _on_dates(rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows of a table partitioned by arrival date, of which only these dates are read."""
    if "arrival_date" in rows.columns:
        return rows.where(F.col("arrival_date").isin(dates))
    return rows.where(F.col("arrival_date_key").isin([int(f"{d:%Y%m%d}") for d in dates]))


def load_clean_journeys(wh: Warehouse, visits: DataFrame | None = None, dates: list[dt.date] | None = None) -> int:
    """Insert journeys whose key the clean table does not hold yet (first delivery wins).

    A journey key contains its arrival time, so only the dates of the batch can hold it.
    ``dates`` are these, if the caller knows them.
    """
    visits = wh.read("bronze.journeys") if visits is None else visits
    stored = None
    if wh.exists("silver.journeys"):
        stored = _on_dates(wh.read("silver.journeys"), arrival_dates(visits) if dates is None else dates)
    clean = journeys.new_journeys_by_date(visits, wh.read("silver.ward_snapshot"), stored)
    return wh.write(clean, "silver.journeys", mode="append", load_name="clean_journeys", clustered=True)


def load_clean_journeys_upsert(wh: Warehouse, visits: DataFrame | None = None) -> int:
    """True upsert: each key takes its latest delivery; only touched dates are rewritten.

    Incoming journeys replace stored rows of an earlier delivery and add new keys. The
    arrival dates they touch are rebuilt from their stored rows plus the incoming ones;
    other dates are not read or written. A re-run writes the same rows again.
    """
    visits = wh.read("bronze.journeys") if visits is None else visits
    incoming = journeys.upsert_journeys(visits, wh.read("silver.ward_snapshot"))
    extends = wh.exists("silver.journeys")
    if extends:
        incoming = journeys.latest_of_both(_on_dates(wh.read("silver.journeys"), arrival_dates(visits)), incoming)
    return wh.write(incoming, "silver.journeys", mode="replace_partitions", load_name="clean_journeys", clustered=not extends)


def load_dim_ward(wh: Warehouse) -> int:
    """Type 1 update of the ward dimension from the stored snapshot."""
    dim = dimensions.update_dim_ward(wh.read("gold.dim_ward"), wh.read("silver.ward_snapshot"))
    return wh.write(dim, "gold.dim_ward", load_name="dim_ward")


def _rows_per_date(rows: DataFrame) -> dict[dt.date, int]:
    """Rows of a table on each arrival date, counted from its partitions without reading other columns."""
    by_key = F.to_date(F.col("arrival_date_key").cast("string"), "yyyyMMdd") if "arrival_date_key" in rows.columns else F.col("arrival_date")
    return {r["d"]: r["n"] for r in rows.groupBy(by_key.alias("d")).agg(F.count("*").alias("n")).collect()}


def dates_grown(rows: DataFrame, held: DataFrame) -> list[dt.date]:
    """Arrival dates of which ``held`` has not as many journeys as ``rows``."""
    before = _rows_per_date(held)
    return sorted(d for d, n in _rows_per_date(rows).items() if before.get(d) != n)


def dates_behind(wh: Warehouse) -> list[dt.date]:
    """Arrival dates of which the fact lacks journeys that the clean table holds."""
    return dates_grown(wh.read("silver.journeys"), wh.read("gold.fact_journey"))


def not_held(rows: DataFrame, held: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows of a stored table on these arrival dates whose journey ``held`` lacks, clustered by date.

    Keys are compared on dates of which ``held`` has some journeys. Rows of other dates are
    taken as they are stored.
    """
    some = set(_rows_per_date(_on_dates(held, dates)))
    new = _on_dates(rows, [d for d in dates if d not in some])
    if not some:
        return new
    late = merge.insert_only(_on_dates(rows, sorted(some)), _on_dates(held, sorted(some)), ["journey_key"])
    late = late.hint("rebalance", "arrival_date" if "arrival_date" in rows.columns else "arrival_date_key")
    return new.unionByName(late)


def new_facts(wh: Warehouse, dates: list[dt.date]) -> DataFrame:
    """Fact rows of those dates' clean journeys that the fact does not hold yet."""
    clean = not_held(wh.read("silver.journeys"), wh.read("gold.fact_journey"), dates)
    return facts.fact_journey(clean, wh.read("gold.dim_ward"))


def load_fact_journey(wh: Warehouse, dates: list[dt.date] | None = None) -> int:
    """Append fact rows for clean journeys the fact does not hold yet.

    Only the given arrival dates are read, or else those of which the fact lacks rows.
    Feeding the fact from the stored clean rows (not from the batch) lets a run that
    stopped between the two writes heal on the next run.
    """
    dates = dates_behind(wh) if dates is None else dates
    # The ward lookup is a left join, so it never drops a journey; a duplicated one
    # would repeat its journey key, which the write's key validation refuses.
    return wh.write(new_facts(wh, dates), "gold.fact_journey", mode="append", load_name="fact_journey", clustered=True)


def load_journey_summary(wh: Warehouse, dates: list[dt.date]) -> int:
    """Bring the dashboard's summary up to date with the fact on the given arrival dates."""
    summary = kpis.journey_summary(_on_dates(wh.read("gold.fact_journey"), dates))
    return wh.write(summary, "gold.journey_summary", mode="replace_partitions", load_name="journey_summary")


def backfill_month(wh: Warehouse, visits: DataFrame, month: dt.date) -> None:
    """Rebuild the clean journeys and facts that arrived in a month, latest deliveries winning.

    Takes effect for corrections that the insert-only load ignored. Other months are neither
    read nor written, and running it again changes nothing.
    """
    first = month.replace(day=1)
    after = (first + dt.timedelta(days=32)).replace(day=1)
    near = F.col("arrival_ts").between(F.lit(first - dt.timedelta(days=1)), F.lit(after + dt.timedelta(days=1)))
    clean = journeys.upsert_journeys(visits.where(near), wh.read("silver.ward_snapshot"))
    clean = clean.where((F.col("arrival_date") >= F.lit(first)) & (F.col("arrival_date") < F.lit(after)))
    wh.write(clean, "silver.journeys", mode="replace_partitions", load_name="clean_journeys", clustered=True)
    dates = [first + dt.timedelta(days=i) for i in range((after - first).days)]
    fact = facts.fact_journey(_on_dates(wh.read("silver.journeys"), dates), wh.read("gold.dim_ward"))
    wh.write(fact, "gold.fact_journey", mode="replace_partitions", load_name="fact_journey", clustered=True)


def run_journey_flow(wh: Warehouse, visits: DataFrame, census: DataFrame, load_time=None) -> None:
    """One full cycle: land both feeds, then snapshot, clean journeys, dimension, fact."""
    land_visits(wh, visits, load_time)
    land_census(wh, census, load_time)
    load_ward_snapshot(wh)
    load_clean_journeys(wh)
    load_dim_ward(wh)
    load_fact_journey(wh)
