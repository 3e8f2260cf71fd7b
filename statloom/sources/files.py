"""Inbox listings and download manifests as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.text import strip

TRADE_EXTENSIONS = ("csv", "xlsx", "xls")
WORKBOOK_EXTENSIONS = ("xlsx", "xls")


def extension(name: Column) -> Column:
    """Text after the last '.', lower-cased; '' when the name has no dot."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def is_lock_file(name: Column) -> Column:
    """Office lock files start with ``~$``."""
    return name.startswith("~$")


def kept_file(name: Column, extensions: tuple[str, ...] = TRADE_EXTENSIONS) -> Column:
    """A data file a job reads: a listed extension (any case) and not a lock file."""
    return extension(name).isin(*extensions) & ~is_lock_file(name)


def inbox_files(grid: DataFrame, extensions: tuple[str, ...] = TRADE_EXTENSIONS) -> DataFrame:
    """One row per file of a decoded inbox: extension, whether a job reads it, and its row count."""
    return grid.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "file",
        extension(F.col("file")).alias("extension"),
        kept_file(F.col("file"), extensions).alias("kept"),
        "n_rows",
    )


SOURCE_URL_TEMPLATE = "https://storage.{host}.gov.my/{path}"


def resolve_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows to full source URLs, file names and destinations (repeats kept).

    A blank or ``NA`` host means the path is already a full URL; otherwise the host token and
    path fill the storage URL template.
    """
    host = strip(F.col("source1"))
    path = strip(F.col("source2"))
    prefix, rest = SOURCE_URL_TEMPLATE.split("{host}")
    middle = rest.split("{path}")[0]
    url = F.when((host == "") | (host == "NA") | host.isNull(), path).otherwise(
        F.concat(F.lit(prefix), host, F.lit(middle), path)
    )
    return manifest.select(
        host.alias("host"),
        url.alias("url"),
        F.substring_index(url, "/", -1).alias("file_name"),
        strip(F.col("destination")).alias("destination"),
    )
