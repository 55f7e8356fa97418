"""Explicit schemas of the raw inputs and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
PCT = T.DecimalType(5, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_TIMES = ["arrival_ts", "triage_ts", "doctor_ts", "dta_ts", "ward_ts", "discharge_ts"]

RAW_VISITS = _schema(
    ("patient_id", S),
    *[(c, NTZ) for c in EVENT_TIMES],
    ("discharge_reason", S),
    ("location", S),
    ("ingested_ts", NTZ),
)

RAW_CENSUS = _schema(
    ("ward_id", S),
    ("ward_name", S),
    ("specialty", S),
    ("total_beds", I),
    ("occupied_beds", I),
    ("updated_ts", NTZ),
)

RETURN_LINES = _schema(("file_name", S), ("line_no", I), ("line", S))

# The 22 positional fields of a provider return line, in file order.
RETURN_FIELDS = [
    "period", "org_code", "parent_org", "org_name",
    "att_type1", "att_type2", "att_other",
    "booked_type1", "booked_type2", "booked_other",
    "over4h_type1", "over4h_type2", "over4h_other",
    "booked_over4h_type1", "booked_over4h_type2", "booked_over4h_other",
    "waited_4_12h", "waited_12h_plus",
    "adm_type1", "adm_type2", "adm_other", "other_adm",
]
COUNT_FIELDS = RETURN_FIELDS[4:]

RAW_PROVIDER_MONTHS = _schema(("file_name", S), ("line_no", I), *[(c, S) for c in RETURN_FIELDS])

STAGES = [
    ("arrival_to_triage", "arrival_ts", "triage_ts"),
    ("triage_to_doctor", "triage_ts", "doctor_ts"),
    ("doctor_to_dta", "doctor_ts", "dta_ts"),
    ("dta_to_ward", "dta_ts", "ward_ts"),
]
MINS_COLUMNS = [f"mins_{s}" for s, _, _ in STAGES] + ["mins_total"]

CLEAN_JOURNEYS = _schema(
    ("journey_key", S),
    ("patient_id", S),
    *[(c, NTZ) for c in EVENT_TIMES],
    ("discharge_reason", S),
    ("location", S),
    *[(c, I) for c in MINS_COLUMNS],
    ("breached_4h", I),
    ("ward_id", S),
    ("occupancy_pct", PCT),
)

WARD_SNAPSHOT = _schema(
    ("ward_id", S),
    ("ward_name", S),
    ("specialty", S),
    ("total_beds", I),
    ("occupied_beds", I),
    ("occupancy_pct", PCT),
    ("updated_ts", NTZ),
)

PROVIDER_MONTHS = _schema(
    ("period", T.DateType()),
    ("org_code", S),
    ("org_name", S),
    ("attendances", I),
    ("over_4h", I),
    ("waited_4_12h", I),
    ("waited_12h_plus", I),
    ("admissions", I),
)
PROVIDER_MEASURES = ["attendances", "over_4h", "waited_4_12h", "waited_12h_plus", "admissions"]

DIM_DATE = _schema(
    ("date_key", I),
    ("full_date", T.DateType()),
    ("day_of_month", I),
    ("day_name", S),
    ("day_of_week", I),
    ("month_name", S),
    ("month_of_year", I),
    ("quarter", I),
    ("year", I),
)

DIM_TIME = _schema(("time_key", I), ("hour", I), ("minute", I), ("day_band", S))

DIM_WARD = _schema(
    ("ward_key", I),
    ("ward_id", S),
    ("ward_name", S),
    ("specialty", S),
    ("total_beds", I),
)

DIM_ORGANISATION = _schema(("org_key", I), ("org_code", S), ("org_name", S))

FACT_JOURNEY = _schema(
    ("journey_key", S),
    ("arrival_date_key", I),
    ("arrival_time_key", I),
    ("dta_date_key", I),
    ("dta_time_key", I),
    ("discharge_date_key", I),
    ("discharge_time_key", I),
    ("ward_key", I),
    *[(c, I) for c in MINS_COLUMNS],
    ("breached_4h", I),
    ("occupancy_pct", PCT),
)

JOURNEY_SUMMARY = _schema(
    ("arrival_date_key", I),
    ("ward_key", I),
    ("band_floor", I),
    *[(c, L) for c in ["visits", "completed", "breaches", "total_mins", "dta_waits", "dta_wait_mins"]],
)

FACT_PROVIDER_MONTH = _schema(
    ("fact_key", I),
    ("date_key", I),
    ("org_key", I),
    *[(c, I) for c in PROVIDER_MEASURES],
)

REJECTED_RETURN_ROWS = _schema(
    ("file_name", S), ("line_no", I), ("reason", S), ("period", S), ("org_code", S)
)

VISIT_REJECTS = _schema(("journey_key", S), ("patient_id", S), ("ingested_ts", NTZ), ("reason", S))

QUALITY_REPORT = _schema(("layer", S), ("check_name", S), ("violations", L), ("passed", T.BooleanType()))


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
