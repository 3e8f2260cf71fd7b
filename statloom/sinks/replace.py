"""Published tables: full replaces, shrink guards, key upserts and appends that survive a failed write.

Every write goes to a new folder, and counts once Spark has marked it complete with ``_SUCCESS``.  Folders lie in
versions: a replace starts a version, an append adds to the newest.  The table is all complete folders of
the newest version that has one, so a write that dies leaves the table as it was, and appends that
overlap keep each other's rows.  Two runs must not load the same period at once, nor append during a replace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.merges import upsert_by_key
from statloom.session import stored

FIRST = "0" * 12  # the version of a table that was never replaced


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any Hadoop file system; none if it doesn't exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def _current(spark: SparkSession, target: str) -> tuple[str, list[str]]:
    """The table's version and its complete folders; a plain Parquet folder belongs to its own first version."""
    for version in reversed(_names(spark, f"{target}/_versions")):
        at = f"{target}/_versions/{version}"
        complete = [f"{at}/{x}" for x in _names(spark, at) if "_SUCCESS" in _names(spark, f"{at}/{x}")]
        if complete and version != FIRST:
            return version, complete
        if version == FIRST:
            return FIRST, _plain(spark, target) + complete
    return FIRST, _plain(spark, target)


def _plain(spark: SparkSession, target: str) -> list[str]:
    return [target] if any(not name.startswith("_") for name in _names(spark, target)) else []


def read_published(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame | None:
    """The table as it stands, or None if it doesn't exist; any other trouble is an error."""
    folders = _current(spark, target)[1]
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders)


def _written(df: DataFrame, target: str, version: str) -> str:
    folder = f"{target}/_versions/{version}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def shrink_check(old: DataFrame, new: DataFrame, by: list[str], max_shrink: float = 0.1) -> DataFrame:
    """One row per group present on either side: old_rows, new_rows and whether a replace is accepted.

    A replace is refused when ``new_rows < old_rows * (1 - max_shrink)``.
    """
    o = old.groupBy(*by).agg(F.count(F.lit(1)).alias("old_rows"))
    n = new.groupBy(*by).agg(F.count(F.lit(1)).alias("new_rows"))
    both = o.join(n, by, "full")
    return both.select(
        *by,
        F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
    ).withColumn("accepted", F.col("new_rows") >= F.col("old_rows") * F.lit(1.0 - max_shrink))


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Replace a published table, even with an empty result; returns it read back."""
    spark = df.sparkSession
    newest = _names(spark, f"{target}/_versions")[-1:] or [FIRST]
    version = f"{int(newest[0][:len(FIRST)]) + 1:012d}-{uuid.uuid4().hex}"
    return spark.read.schema(df.schema).parquet(_written(df, target, version))


def replace_groups(df: DataFrame, target: str, by: list[str], accept: DataFrame) -> DataFrame:
    """Replace the accepted groups of a published table with their rows in ``df``; other groups keep theirs."""
    accepted = accept.filter("accepted").select(*by)
    current = read_published(df.sparkSession, target)
    kept = df.join(accepted, by, "left_semi")
    return replace_table(kept if current is None else kept.unionByName(current.join(accepted, by, "left_anti")), target)


def guarded_replace(spark: SparkSession, df: DataFrame, target: str, max_shrink: float = 0.1) -> bool:
    """Replace ``target`` with ``df`` unless it would lose more than ``max_shrink`` of its rows."""
    old, new = read_published(spark, target), stored(df, "replacement")
    if old is not None and new.count() < old.count() * (1.0 - max_shrink):
        return False
    replace_table(new, target)
    return True


def upsert_table(spark: SparkSession, new: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Upsert ``new`` into a published table keyed on ``keys`` (as text); creates an absent one."""
    current = read_published(spark, target)
    return replace_table(new if current is None else upsert_by_key(current, new, keys), target)


def append_rows(df: DataFrame, target: str) -> int:
    """Append ``df`` to a published table, all of it or nothing; returns the number of rows."""
    spark = df.sparkSession
    folder = _written(df, target, _current(spark, target)[0])
    return spark.read.schema(df.schema).parquet(folder).count()


def append_periods(rows: DataFrame, target: str, period: str) -> int:
    """Append the rows whose ``period`` the published table lacks; returns their number.

    Periods load whole or not at all, so a run after a failure loads what is missing and a repeated
    run appends nothing.
    """
    live = read_published(rows.sparkSession, target)
    if live is not None:
        rows = rows.join(live.select(period).distinct(), period, "left_anti").select(*rows.columns)
    return append_rows(rows, target)
