"""Stored lead tables: partitioned Parquet folders keyed by ``Mobile, Month, Year``.

A table is a folder partitioned by ``Year`` and ``Month``. Upserts rewrite
only the partitions they touch (dynamic partition overwrite). A rewrite of
several partitions is not atomic across partitions and assumes a single
writer per table. The new rows are therefore written beside the table first,
and if a run stops while it replaces partitions, the next one starts by
replacing them from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import LEAD_SCHEMA, PARTITION_COLUMNS
from touchline.session import fresh_path, setting

# How much of the staged rows a task replaces partitions from: it sorts them in memory.
APPLIED_AT_ONCE = "16m"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none if it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (staging); never used on caller paths."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def stage_rewrite(spark: SparkSession, rows: DataFrame, path: str) -> str:
    """Write the rows that shall replace partitions of the table at ``path`` beside it; returns their folder.

    Rows of a partition should lie together in few tasks, since :func:`apply_rewrite` doesn't shuffle them again.
    """
    folder = new_rewrite(path)
    rows.write.parquet(f"{folder}/rows")
    return folder


def new_rewrite(path: str) -> str:
    """A folder beside the table at ``path`` that no other run uses."""
    return f"{path.rstrip('/')}.rewrites/{uuid.uuid4().hex}"


def apply_rewrite(spark: SparkSession, folder: str, path: str, partition_by: Sequence[str], schema: T.StructType) -> None:
    """Replace the partitions that the staged rows hold, each written as a few files if its rows were staged together."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", APPLIED_AT_ONCE):
        (spark.read.parquet(f"{folder}/rows").select(*schema.fieldNames())
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def finish_rewrites(spark: SparkSession, path: str, partition_by: Sequence[str], schema: T.StructType) -> int:
    """Apply complete rewrites that an earlier run staged but didn't finish; returns how many.

    A staged replacement of the whole table is among them and comes first: it makes
    older rewrites void. Their folders stay, marked as applied: only the run that made a folder removes it.
    """
    done = 0
    for folder in pending_rewrites(spark, path):
        if path_exists(spark, f"{folder}/whole"):
            replace_with(spark, folder, path, partition_by, schema)
        else:
            apply_rewrite(spark, folder, path, partition_by, schema)
        mark_applied(spark, folder)
        done += 1
    return done


def pending_rewrites(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete rewrites that were never applied, oldest first."""
    fs, waiting = _fs_and_path(spark, f"{path.rstrip('/')}.rewrites")
    if not fs.exists(waiting):
        return []
    folders = [s.getPath().toString() for s in sorted(fs.listStatus(waiting), key=lambda s: s.getModificationTime())]
    return [f for f in folders if path_exists(spark, f"{f}/rows/_SUCCESS") and not path_exists(spark, f"{f}/applied")]


def mark_applied(spark: SparkSession, folder: str) -> None:
    """From now on nobody applies this rewrite again."""
    fs, mark = _fs_and_path(spark, f"{folder}/applied")
    fs.create(mark).close()


def replace_with(spark: SparkSession, folder: str, path: str, partition_by: Sequence[str], schema: T.StructType) -> None:
    """Make the staged rows the whole table."""
    (spark.read.schema(schema).parquet(f"{folder}/rows").select(*schema.fieldNames()).hint("rebalance", *partition_by)
          .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))


class LeadTable:
    """One stored lead table at ``path`` with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = LEAD_SCHEMA,
                 name: str | None = None, partition_by: Sequence[str] = PARTITION_COLUMNS):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = name or path.rstrip("/").rsplit("/", 1)[-1]
        self.partition_by = list(partition_by)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def ensure(self) -> bool:
        """Create the table empty if absent, then finish what a stopped run left undone. Returns created."""
        created = not self.exists()
        if created:
            self._write_empty()
        finish_rewrites(self.spark, self.path, self.partition_by, self.schema)
        return created

    def reset(self) -> None:
        """Replace the table's contents with no rows, keeping its fixed schema and partitioning."""
        self.replace_all(self.spark.createDataFrame([], self.schema))

    def _write_empty(self) -> None:
        empty = self.spark.createDataFrame([], self.schema)
        (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .partitionBy(*self.partition_by).parquet(self.path))

    def read(self) -> DataFrame:
        """All rows, columns in stored order."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_partitions_of(self, batch: DataFrame) -> DataFrame:
        """Only the ``Year, Month`` partitions that ``batch`` holds.

        The batch's months are a calendar-bounded set, and as a literal filter
        they prune folders at listing time.
        """
        months = (batch.select(*self.partition_by).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
                       .distinct().collect())
        return self.read_partitions(months)

    def read_partitions(self, keys: Sequence[Row]) -> DataFrame:
        """Only the given partitions, null values included."""
        wanted = F.lit(False)
        for key in keys:
            wanted = wanted | reduce(and_, [F.col(c).eqNullSafe(F.lit(key[c])) for c in self.partition_by])
        return self.read().where(wanted)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Rewrite exactly the partitions present in ``rows``; every other partition is untouched.

        Rows are rebalanced by partition columns first, so a partition is written
        as a few files rather than one per task; a large partition is still split.
        """
        (rows.select(*self.columns).hint("rebalance", *self.partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(self.path))

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``, which may come from this very table.

        The rows are written beside the table first, and rewrites that stopped runs
        left behind become void, so that none of them brings old rows back. If this
        run stops too, the next one replaces the table from the staged rows.
        """
        void = pending_rewrites(self.spark, self.path)
        folder = new_rewrite(self.path)
        fs, whole = _fs_and_path(self.spark, f"{folder}/whole")
        fs.create(whole).close()   # before the rows: once they are complete, they count as the whole table
        rows.select(*self.columns).write.parquet(f"{folder}/rows")
        for old in void:
            mark_applied(self.spark, old)
        replace_with(self.spark, folder, self.path, self.partition_by, self.schema)
        remove_own_path(self.spark, folder)


class Staging:
    """A staging folder unique to this run under the shared work folder, removed on exit, also on error."""

    def __init__(self, spark: SparkSession, purpose: str = "staging"):
        self.spark = spark
        self.path = fresh_path(spark, purpose)
        self._used: list[str] = []

    def write(self, df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` under this folder and return what reads back (lineage cut at the files)."""
        target = f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(target)
        self._used.append(target)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        out = reader.parquet(target)
        return out.select(*schema.fieldNames()) if schema is not None else out

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc) -> None:
        remove_own_path(self.spark, self.path)


def storage_type(data_type: T.DataType) -> str:
    """Warehouse type of a column: 32/64-bit integers are INTEGER, doubles FLOAT, dates DATE, the rest STRING."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return "INTEGER"
    if isinstance(data_type, T.DoubleType):
        return "FLOAT"
    if isinstance(data_type, T.DateType):
        return "DATE"
    return "STRING"


def storage_schema_rows(schema: T.StructType) -> list[tuple[int, str, str, str]]:
    """``(position, column_name, storage_type, mode)`` per column; ``Date`` is a required DATE."""
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name == "Date":
            rows.append((pos, f.name, "DATE", "REQUIRED"))
        else:
            kind = storage_type(f.dataType)
            rows.append((pos, f.name, "STRING" if kind == "DATE" else kind, "NULLABLE"))
    return rows


def storage_schema(schema: T.StructType) -> T.StructType:
    """The Spark schema a derived warehouse table is stored with."""
    spark_type = {"INTEGER": T.LongType(), "FLOAT": T.DoubleType(), "DATE": T.DateType(), "STRING": T.StringType()}
    return T.StructType([T.StructField(name, spark_type[kind], mode != "REQUIRED")
                         for _, name, kind, mode in storage_schema_rows(schema)])
