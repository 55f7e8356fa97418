"""Operational analytics over clean journeys: percentiles, patients, episodes,
department census by hour, long stays, trolley waits and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import hour_ceil, hour_floor, micros_since_epoch, month_start, norm_code
from aeflow.operators.sequences import running_sums, with_previous

_HOUR_US = 3_600_000_000

STAGE_COLUMNS = {s: f"mins_{s}" for s, _, _ in schemas.STAGES} | {"total": "mins_total"}


def stage_values(journeys: DataFrame) -> DataFrame:
    """(period, stage, value) for every non-null stage wait."""
    arr = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(c).alias("v")) for s, c in STAGE_COLUMNS.items()])
    out = journeys.select(month_start("arrival_ts").alias("period"), F.explode(arr).alias("_s"))
    return out.select("period", "_s.stage", F.col("_s.v").alias("value")).where(F.col("value").isNotNull())


def stage_wait_percentiles(journeys: DataFrame, quantiles=(0.5, 0.95)) -> DataFrame:
    """Exact nearest-rank percentiles per month and stage.

    Values are first counted per (month, stage, value), combined map-side, so the
    ordered pass runs over distinct minute values only, never over raw rows.
    """
    hist = stage_values(journeys).groupBy("period", "stage", "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("period", "stage").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("period", "stage")))
    picks = []
    for q in quantiles:
        pct = int(round(q * 100))
        picks.append(F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("value"))).cast("int").alias(f"p{pct}"))
    return hist.groupBy("period", "stage").agg(F.max("n").cast("long").alias("n"), *picks)


def stage_wait_quantiles_approx(journeys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile (rank error about 1/accuracy), exact n."""
    g = stage_values(journeys).groupBy("period", "stage").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select("period", "stage", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


def distinct_patients_monthly(journeys: DataFrame) -> DataFrame:
    g = journeys.groupBy(month_start("arrival_ts").alias("period")).agg(
        F.countDistinct("patient_id").cast("long").alias("patients"), F.count(F.lit(1)).cast("long").alias("journeys")
    )
    return g.withColumn("journeys_per_patient", F.col("journeys") / F.col("patients"))


def distinct_patients_monthly_approx(journeys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients; mergeable sketches make it
    independent of partitioning and row order."""
    return journeys.groupBy(month_start("arrival_ts").alias("period")).agg(
        F.count(F.lit(1)).cast("long").alias("journeys"),
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"),
    )


def _hours_between(a: Column, b: Column) -> Column:
    return (micros_since_epoch(b) - micros_since_epoch(a)) / _HOUR_US


def _with_prev_arrival(journeys: DataFrame) -> DataFrame:
    j = with_previous(journeys, "patient_id", ["arrival_ts"], ["arrival_ts"], "_prev")
    return j.withColumn("_prev", F.col("_prev.arrival_ts"))


_DAY_HOURS = 24


def _patient_days(journeys: DataFrame) -> DataFrame:
    """Per (patient, arrival day): first and last arrival, journeys, and the last
    arrival of the patient's previous day with journeys. The window runs over a
    patient's days only, so it is bounded by the calendar."""
    days = journeys.groupBy("patient_id", F.to_date("arrival_ts").alias("_day")).agg(
        F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("patient_id").orderBy("_day")
    return days.withColumn("_prev_last", F.lag("_last").over(w))


def episodes(journeys: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Care episodes: a journey more than ``gap_hours`` after the patient's previous
    arrival starts a new one.

    With a gap of a day or more, two journeys of one day always share an episode, so
    only a day's first journey can start one. Episode numbers, starts and offsets
    then come from the per-(patient, day) summary; rows only need their rank within
    their own patient-day. Shorter gaps take the general previous-row path.
    """
    j = journeys.select("journey_key", "patient_id", "arrival_ts")
    if gap_hours < _DAY_HOURS:
        return _episodes_by_previous_row(j, gap_hours)
    days = _patient_days(j)
    starts = F.col("_prev_last").isNull() | (_hours_between(F.col("_prev_last"), F.col("_first")) > gap_hours)
    upto = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_start", starts).withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    days = days.select(
        "patient_id",
        "_day",
        F.sum(F.col("_start").cast("int")).over(upto).alias("episode_no"),
        F.last(F.when(F.col("_start"), F.col("_first")), ignorenulls=True).over(upto).alias("episode_start"),
        (F.col("_rows_before") - F.last(F.when(F.col("_start"), F.col("_rows_before")), ignorenulls=True).over(upto)).alias("_offset"),
    )
    rank = F.row_number().over(Window.partitionBy("patient_id", "_day").orderBy("arrival_ts"))
    rows = j.withColumn("_day", F.to_date("arrival_ts")).withColumn("_rank", rank)
    out = rows.join(days, ["patient_id", "_day"])
    return out.select(
        "journey_key", "patient_id", F.col("episode_no").cast("int"), "episode_start",
        (F.col("_offset") + F.col("_rank")).cast("int").alias("position"),
    )


def _episodes_by_previous_row(j: DataFrame, gap_hours: int) -> DataFrame:
    j = _with_prev_arrival(j)
    starts = F.col("_prev").isNull() | (_hours_between(F.col("_prev"), F.col("arrival_ts")) > gap_hours)
    j = running_sums(j, "patient_id", ["arrival_ts"], {"episode_no": starts.cast("int"), "_idx": F.lit(1)})
    ep = j.groupBy("patient_id", "episode_no").agg(F.min("arrival_ts").alias("episode_start"), F.min("_idx").alias("_i0"))
    out = j.join(ep, ["patient_id", "episode_no"])
    return out.select(
        "journey_key", "patient_id", F.col("episode_no").cast("int"), "episode_start",
        (F.col("_idx") - F.col("_i0") + 1).cast("int").alias("position"),
    )


def reattendance(journeys: DataFrame, within_hours: int = 168) -> DataFrame:
    """Share of journeys whose patient arrived before within the previous seven days.

    With a window of a day or more, every journey after a patient's first of the day
    is a reattendance; the first one is when the patient's previous day with
    journeys ended within the window. So the per-(patient, day) summary suffices.
    """
    if within_hours < _DAY_HOURS:
        j = _with_prev_arrival(journeys.select("journey_key", "patient_id", "arrival_ts"))
        re = F.col("_prev").isNotNull() & (_hours_between(F.col("_prev"), F.col("arrival_ts")) <= within_hours)
        per = j.select("patient_id", month_start("arrival_ts").alias("period"), F.lit(1).alias("_n"), re.cast("int").alias("_re"))
    else:
        days = _patient_days(journeys.select("patient_id", "arrival_ts"))
        first_re = F.col("_prev_last").isNotNull() & (_hours_between(F.col("_prev_last"), F.col("_first")) <= within_hours)
        per = days.select(
            "patient_id", month_start("_day").alias("period"), F.col("_n"),
            (F.col("_n") - 1 + first_re.cast("int")).alias("_re"),
        )
    g = per.groupBy("period").agg(
        F.sum("_n").cast("long").alias("journeys"),
        F.sum("_re").cast("long").alias("reattendances"),
        F.countDistinct("patient_id").cast("long").alias("patients"),
    )
    return g.select("period", "journeys", "reattendances", (F.col("reattendances") / F.col("journeys")).alias("rate"), "patients")


def hours_of_years(spark, years: DataFrame) -> DataFrame:
    """Every clock hour of every whole year between the smallest and largest ``year``."""
    b = years.agg(F.min("year").alias("y0"), F.max("year").alias("y1")).where(F.col("y0").isNotNull())
    start = F.make_timestamp_ntz(F.col("y0"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.col("y1"), F.lit(12), F.lit(31), F.lit(23), F.lit(0), F.lit(0))
    return b.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))


def department_census_by_hour(spark, journeys: DataFrame) -> DataFrame:
    """Patients present at the start of every hour of the arrival years, and arrivals per hour.

    Each stay adds +1 at the first hour start it covers and -1 at the first one after
    discharge; deltas are summed per hour map-side and a running sum over the hour
    grid (bounded by the calendar) gives the count present.
    """
    grid = hours_of_years(spark, journeys.select(F.year("arrival_ts").alias("year")))
    stays = journeys.where(F.col("discharge_ts").isNotNull() & (F.col("discharge_ts") > F.col("arrival_ts")))
    deltas = stays.select(F.explode(F.array(
        F.struct(hour_ceil(F.col("arrival_ts")).alias("h"), F.lit(1).alias("d")),
        F.struct(hour_ceil(F.col("discharge_ts")).alias("h"), F.lit(-1).alias("d")),
    )).alias("_e")).groupBy(F.col("_e.h").alias("h")).agg(F.sum("_e.d").alias("d"))
    arrivals = journeys.groupBy(hour_floor(F.col("arrival_ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("arrivals"))
    events = grid.select(F.col("hour_start").alias("h"), F.lit(0).cast("long").alias("d")).unionByName(deltas.select("h", F.col("d").cast("long")))
    events = events.groupBy("h").agg(F.sum("d").alias("d"))
    running = events.withColumn("present", F.sum("d").over(Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)))
    out = grid.join(running.select(F.col("h").alias("hour_start"), "present"), "hour_start", "left")
    out = out.join(arrivals, "hour_start", "left")
    return out.select("hour_start", F.col("present").cast("long"), F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"))


def long_stays(journeys: DataFrame, over_minutes: int = 720) -> DataFrame:
    long_ = F.col("mins_total") > over_minutes
    return journeys.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count("mins_total").cast("long").alias("completed"),
        F.count_if(long_).cast("long").alias("over_12h"),
        F.count_if(long_ & F.col("ward_id").isNotNull()).cast("long").alias("over_12h_admitted"),
        F.max("mins_total").cast("int").alias("longest_mins"),
    )


def trolley_waits(journeys: DataFrame) -> DataFrame:
    """Decision-to-ward waits per ward and month in the 4-12 and 12+ hour bands."""
    j = journeys.where(F.col("ward_id").isNotNull() & F.col("mins_dta_to_ward").isNotNull())
    m = F.col("mins_dta_to_ward")
    return j.groupBy(norm_code("ward_id").alias("ward_id"), month_start("arrival_ts").alias("period")).agg(
        F.count(F.lit(1)).cast("long").alias("decided"),
        F.count_if((m > 240) & (m <= 720)).cast("long").alias("waited_4_12h"),
        F.count_if(m > 720).cast("long").alias("waited_12h_plus"),
        F.max(m).cast("int").alias("max_wait_mins"),
    )


def arrivals_by_hour_weekday(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy(
        (F.weekday("arrival_ts") + 1).cast("int").alias("day_of_week"), F.hour("arrival_ts").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("arrivals"),
        F.sum("breached_4h").cast("long").alias("breaches"),
        F.count("ward_id").cast("long").alias("admitted"),
    )


def stage_funnel(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy(month_start("arrival_ts").alias("period")).agg(
        F.count(F.lit(1)).cast("long").alias("arrivals"),
        *[F.count(c).cast("long").alias(n) for c, n in [
            ("triage_ts", "triaged"), ("doctor_ts", "seen"), ("dta_ts", "decided"),
            ("ward_ts", "on_ward"), ("discharge_ts", "discharged"),
        ]],
    )


def stale_open_visits(journeys: DataFrame, as_of: Column, open_hours: int = 24) -> DataFrame:
    """Journeys without a discharge more than ``open_hours`` after arrival, as of ``as_of``."""
    hours = _hours_between(F.col("arrival_ts"), as_of)
    j = journeys.where(F.col("discharge_ts").isNull()).withColumn("hours_open", hours)
    return j.where(F.col("hours_open") > open_hours).select("journey_key", "patient_id", "arrival_ts", "discharge_reason", "hours_open")


def late_arrivals(keyed_visits: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per arrival date: journeys, those first ingested more than a day late, largest delay."""
    first = keyed_visits.groupBy("journey_key").agg(F.min("arrival_ts").alias("arrival_ts"), F.min("ingested_ts").alias("first_in"))
    first = first.withColumn("delay", _hours_between(F.col("arrival_ts"), F.col("first_in")))
    return first.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("long").alias("journeys"),
        F.count_if(F.col("delay") > late_hours).cast("long").alias("late_journeys"),
        F.max("delay").alias("max_delay_hours"),
    )


def negative_wait_rows(journeys: DataFrame) -> DataFrame:
    """Journeys with a backwards stage, naming the earliest negative stage."""
    stages = [s for s, _, _ in schemas.STAGES]
    first = None
    for s in reversed(stages):
        cond = F.col(f"mins_{s}") < 0
        first = F.when(cond, F.lit(s)) if first is None else F.when(cond, F.lit(s)).otherwise(first)
    cols = [f"mins_{s}" for s in stages]
    return journeys.select("journey_key", *cols, first.alias("first_negative")).where(F.col("first_negative").isNotNull())


def audit_sample(journeys: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Bernoulli sample decided by a hash of (seed, journey key): reproducible on any layout."""
    h = F.xxhash64(F.lit(seed), F.col("journey_key"))
    u = F.pmod(h, F.lit(1 << 52)) / float(1 << 52)
    return journeys.where(u < fraction).select("journey_key", "arrival_ts", "discharge_reason", "mins_total", "breached_4h")


def patient_flow(journeys: DataFrame) -> DataFrame:
    """Which recorded stage follows which: journeys, share of those with the first stage, breaches, median minutes.

    A journey's recorded stages are put in order of time; those with equal times keep the
    order of :data:`schemas.EVENT_TIMES`. Its last stage leads to ``end``. Times between
    stages are counted by the second first, so the exact median runs over distinct values.
    """
    stages = F.array(*[F.struct(F.col(c).alias("at"), F.lit(k).alias("k"), F.lit(c.removesuffix("_ts")).alias("stage")) for k, c in enumerate(schemas.EVENT_TIMES)])
    path = F.array_sort(F.filter(stages, lambda x: x["at"].isNotNull()))
    steps = F.transform("path", lambda x, i: F.struct(x.alias("a"), F.get("path", i + 1).alias("b")))
    rows = journeys.select("breached_4h", path.alias("path")).select("breached_4h", F.inline(steps))
    micros = micros_since_epoch(F.col("b.at")) - micros_since_epoch(F.col("a.at"))
    counts = rows.groupBy(F.col("a.stage").alias("from_stage"), F.coalesce("b.stage", F.lit("end")).alias("to_stage"), micros.alias("micros"))
    counts = counts.agg(F.count("*").alias("n"), F.sum("breached_4h").alias("breaches"))
    flow = counts.groupBy("from_stage", "to_stage").agg(
        F.sum("n").alias("journeys"), F.sum("breaches").alias("breaches"), F.percentile(F.col("micros") / 60_000_000, 0.5, F.col("n")).alias("median_mins")
    )
    share = F.col("journeys") / F.sum("journeys").over(Window.partitionBy("from_stage"))
    return flow.select("from_stage", "to_stage", "journeys", share.alias("share"), "breaches", "median_mins")
