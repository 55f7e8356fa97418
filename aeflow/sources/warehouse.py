"""Layered table storage: raw (bronze), clean (silver) and reporting (gold) tables.

Each table is a versioned folder under one root. A replacement is written as a new
version, validated, and only then becomes the table, so a load that fails or stops never
leaves an empty or half-written one, and a table can be rebuilt from itself.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow import schemas
from aeflow.sources.versions import VersionedFolder


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    # Business keys that must also be unique (the code behind a surrogate key).
    unique: tuple[str, ...] = ()
    # Columns stored beside the schema for later loads to compare with.
    tracking: tuple[T.StructField, ...] = ()

    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *self.tracking])


# Which delivery a raw row came with. Landing it again replaces it, so nothing doubles.
DELIVERY = T.StructField("delivery", T.StringType(), True)
# The line of a provider file that a row derives from.
SOURCE_LINE = (T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True))

# Patients who were erased, told by a hash so that the list does not name them.
ERASED_PATIENTS = T.StructType([T.StructField("patient_hash", T.StringType())])
ARRIVAL_SUFFIX = len("_yyyyMMddHHmmss")

# The twelve tables of the three layers.
TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("bronze.journeys", schemas.RAW_VISITS, required=("patient_id",), partition_by=("delivery",), tracking=(DELIVERY,)),
        TableSpec("bronze.ward_census", schemas.RAW_CENSUS, required=("ward_id",), partition_by=("delivery",), tracking=(DELIVERY,)),
        TableSpec("bronze.provider_months", schemas.RAW_PROVIDER_MONTHS),
        TableSpec(
            "silver.journeys",
            schemas.CLEAN_JOURNEYS,
            key=("journey_key",),
            required=("journey_key", "patient_id"),
            partition_by=("arrival_date",),
            tracking=(T.StructField("ingested_ts", T.TimestampNTZType(), True), T.StructField("arrival_date", T.DateType(), True)),
        ),
        TableSpec("silver.ward_snapshot", schemas.WARD_SNAPSHOT, key=("ward_id",), required=("ward_id",)),
        TableSpec("silver.provider_months", schemas.PROVIDER_MONTHS, required=("period", "org_code"), tracking=SOURCE_LINE),
        TableSpec(
            "gold.dim_date",
            schemas.DIM_DATE,
            key=("date_key",),
            required=tuple(schemas.names(schemas.DIM_DATE)),
        ),
        TableSpec(
            "gold.dim_time",
            schemas.DIM_TIME,
            key=("time_key",),
            required=tuple(schemas.names(schemas.DIM_TIME)),
        ),
        TableSpec("gold.dim_ward", schemas.DIM_WARD, key=("ward_key",), required=("ward_key", "ward_id"), unique=("ward_id",)),
        TableSpec(
            "gold.dim_organisation",
            schemas.DIM_ORGANISATION,
            key=("org_key",),
            required=("org_key", "org_code"),
            unique=("org_code",),
        ),
        TableSpec(
            "gold.fact_journey",
            schemas.FACT_JOURNEY,
            key=("journey_key",),
            required=("journey_key", "arrival_date_key", "arrival_time_key", "ward_key"),
            partition_by=("arrival_date_key",),
        ),
        TableSpec(
            "gold.fact_provider_month",
            schemas.FACT_PROVIDER_MONTH,
            key=("fact_key",),
            required=("fact_key", "date_key", "org_key"),
            tracking=SOURCE_LINE,
        ),
        # Quarantine and report tables beside the twelve layer tables.
        TableSpec("gold.journey_summary", schemas.JOURNEY_SUMMARY, required=("arrival_date_key", "ward_key"), partition_by=("arrival_date_key",)),
        TableSpec("silver.rejected_return_rows", schemas.REJECTED_RETURN_ROWS),
        TableSpec("silver.visit_rejects", schemas.VISIT_REJECTS),
        TableSpec("gold.quality_report", schemas.QUALITY_REPORT, key=("layer", "check_name")),
    ]
}


SIDE_TABLES = ("gold.journey_summary", "silver.rejected_return_rows", "silver.visit_rejects", "gold.quality_report")


def names_patients(table: str) -> bool:
    """The table has patient ids, alone or within journey keys."""
    return bool({"patient_id", "journey_key"} & set(TABLES[table].schema.names))


def patient_hash(rows: DataFrame) -> Column:
    """The hash under which a row's patient would be listed as erased."""
    key = F.col("journey_key") if "journey_key" in rows.columns else F.lit(None)
    patient = F.col("patient_id") if "patient_id" in rows.columns else F.substring(key, F.lit(1), F.length(key) - ARRIVAL_SUFFIX)
    return F.sha2(patient, 256)


class ValidationError(RuntimeError):
    """A staged table broke its key or not-null rule; the target was left unchanged."""


@dataclass
class LoadMetric:
    load_name: str
    rows_written: int
    seconds: float


def key_report(df: DataFrame, key: tuple[str, ...] | list[str], required=()) -> dict:
    """Rows, null keys, duplicated key values and nulls per required column.

    Keys are compared by a 64-bit hash first, which shuffles a fraction of what long keys
    take. Where two rows share a hash, keys themselves are counted, so the report is exact.
    """
    key = list(key)
    if key:
        report = _key_report(df.withColumn("_hash", F.xxhash64(*key)), key, required, ["_hash"])
        return report if not report["duplicate_keys"] else _key_report(df, key, required, key)
    return _key_report(df, key, required, key)


def _key_report(df: DataFrame, key: list[str], required, by: list[str]) -> dict:
    """The report of :func:`key_report`, with rows counted per value of ``by`` (combined map-side)."""
    req = list(dict.fromkeys([*key, *required]))
    if not key:
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in req]).first()
        return {"rows": row["_rows"], "null_keys": 0, "duplicate_keys": 0, "nulls": {c: row[f"_null_{c}"] for c in req}}
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(null_key).alias("_null_keys"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in req]
    )
    row = per_key.agg(
        F.sum("_n").alias("_rows"),
        F.sum("_null_keys").alias("_null_keys"),
        F.count_if(F.col("_n") - F.col("_null_keys") > 1).alias("_dups"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in req],
    ).first()
    return {
        "rows": row["_rows"] or 0,
        "null_keys": row["_null_keys"] or 0,
        "duplicate_keys": row["_dups"] or 0,
        "nulls": {c: row[f"_null_{c}"] or 0 for c in req},
    }


@dataclass
class Warehouse:
    """Tables of the three layers under one root folder."""

    spark: SparkSession
    root: str
    metrics: list[LoadMetric] = field(default_factory=list)
    _folders: dict[str, VersionedFolder] = field(default_factory=dict)

    def folder(self, table: str) -> VersionedFolder:
        """The versions of a table, or of other state kept under the root."""
        if table not in self._folders:
            self._folders[table] = VersionedFolder(self.spark, f"{self.root.rstrip('/')}/{table.replace('.', '/')}")
        return self._folders[table]

    def exists(self, table: str) -> bool:
        return self.folder(table).current() is not None

    # -- reading ------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The stored table with its tracking columns; empty when it was never written."""
        self._put_rewritten_partitions(table)
        return self.folder(table).read(TABLES[table].stored_schema())

    def table(self, table: str) -> DataFrame:
        """The stored table as its users see it, without tracking columns."""
        return self.read(table).select(*TABLES[table].schema.names)

    def erased_patients(self) -> DataFrame:
        """The list of erased patients, sent to every task: it is short next to the tables,
        whose rows then stay where they are."""
        return F.broadcast(self.folder("control/erased_patients").read(ERASED_PATIENTS))

    # -- writing ------------------------------------------------------------------

    def _without_erased(self, rows: DataFrame, table: str) -> DataFrame:
        if not names_patients(table) or not self.exists("control/erased_patients"):
            return rows
        return rows.join(self.erased_patients(), patient_hash(rows) == F.col("patient_hash"), "left_anti")

    def _validate(self, rows: DataFrame, table: str) -> int:
        spec = TABLES[table]
        report = key_report(rows, spec.key, spec.required)
        bad = [c for c, n in report["nulls"].items() if n]
        if report["null_keys"] or report["duplicate_keys"] or bad:
            raise ValidationError(
                f"{table}: {report['null_keys']} null keys, {report['duplicate_keys']} duplicated keys, "
                f"nulls in {bad}"
            )
        for col in spec.unique:
            if key_report(rows, [col])["duplicate_keys"]:
                raise ValidationError(f"{table}: {col} is not unique")
        return report["rows"]

    def _clustered(self, rows: DataFrame, table: str) -> DataFrame:
        """Rows clustered by partition value, so that each task writes few files instead of one
        per value; adaptive execution splits a busy day over several tasks and merges small
        ones by size."""
        partition_by = TABLES[table].partition_by
        return rows.hint("rebalance", *partition_by) if partition_by and partition_by != (DELIVERY.name,) else rows

    def _write_files(self, rows: DataFrame, table: str, path: str, mode: str, clustered: bool = False, **options) -> None:
        partition_by = TABLES[table].partition_by
        if not clustered:
            rows = self._clustered(rows, table)
        # Patient ids and keys are hexadecimal digits, which zstd halves and snappy does not.
        writer = rows.write.mode(mode).options(compression="zstd", **options)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", load_name: str | None = None, check=None, clustered: bool = False) -> int:
        """Replace a table (``overwrite``), extend it (``append``) or rewrite the
        partitions that the rows touch (``replace_partitions``); returns the rows written.

        Rows are validated first: keys, required columns, business keys, and ``check``,
        which gets their number and may raise. When any of it fails the table is unchanged.
        Appends do not compare keys with the table: callers leave out what it holds. An
        append that is stopped may have added some of its rows; running it again adds the rest.
        Rows of erased patients are left out, whichever load brings them. ``clustered`` says
        that each task already has rows of few partitions, so they are not shuffled again.
        """
        started = time.perf_counter()
        df = self._without_erased(df.select(*TABLES[table].stored_schema().names), table)
        self._put_rewritten_partitions(table)
        current = self.folder(table).current()
        if mode == "append" and current:
            # Computed once, kept on executors (spilling to disk) for validation and
            # the write; a lost block is recomputed from lineage.
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rows = self._checked(kept, table, check)
                self._write_files(kept, table, current, "append", clustered)
            finally:
                kept.unpersist()
            self.spark.catalog.refreshByPath(current)
        else:
            rewrite = mode == "replace_partitions" and current is not None
            folder = self._rewrites(table) if rewrite else self.folder(table)
            version = folder.next()
            if rewrite:
                # Clustered as they are kept aside, they are not shuffled on their way into the table.
                (df if clustered else self._clustered(df, table)).write.option("compression", "zstd").parquet(version)
            else:
                self._write_files(df, table, version, "error", clustered)
            rows = self._checked(self.spark.read.schema(df.schema).parquet(version), table, check)
            folder.publish(version)
            self._put_rewritten_partitions(table)
        self.metrics.append(LoadMetric(load_name or table, rows, time.perf_counter() - started))
        return rows

    def _rewrites(self, table: str) -> VersionedFolder:
        return self.folder(f"_rewrites/{table}")

    def _put_rewritten_partitions(self, table: str) -> None:
        """Carry validated partitions into the table, also those that an earlier run was stopped at.

        Files of a partition cannot be exchanged in one step. The rows are therefore kept
        aside until all of them are in place, and every reader and writer looks there first.
        """
        if not TABLES[table].partition_by:
            return
        rewrites = self._rewrites(table)
        version = rewrites.unapplied()
        if version:
            current = self.folder(table).current()
            rows = self.spark.read.schema(TABLES[table].stored_schema()).parquet(version)
            self._write_files(rows, table, current, "overwrite", clustered=True, partitionOverwriteMode="dynamic")
            self.spark.catalog.refreshByPath(current)
            rewrites.applied(version)

    def _checked(self, rows: DataFrame, table: str, check) -> int:
        count = self._validate(rows, table)
        if check is not None:
            check(count)
        return count

    def left_over(self, table: str) -> list[str]:
        """Folders of a table's replaced versions; no later read needs them."""
        return self.folder(table).left_over() + self._rewrites(table).left_over()

    def ensure(self, table: str) -> None:
        """Create an empty table if it has never been written."""
        if not self.exists(table):
            self.write(self.read(table), table, load_name=f"create {table}")
            self.metrics.pop()


def create_layer_tables(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Create the bronze, silver and gold databases and their twelve tables if absent.

    The provider landing table is always emptied, so reloading the monthly files never
    doubles its rows. Names in the catalog lead to the versions current now; run this again
    after tables were replaced. Returns one row per table with its location.
    """
    rows = []
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse.root.rstrip('/')}/{layer}'")
    for name, spec in TABLES.items():
        if name in SIDE_TABLES:
            continue
        if name == "bronze.provider_months" and warehouse.exists(name):
            warehouse.write(warehouse.read(name).limit(0), name, load_name="recreate")
            warehouse.metrics.pop()
        warehouse.ensure(name)
        path = warehouse.folder(name).current()
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored_schema().fields)
        part = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{path}'")
        if spec.partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        rows.append((name.split(".")[0], name.split(".")[1], path, len(spec.schema.fields)))
    return spark.createDataFrame(rows, "layer string, table_name string, location string, columns int")
