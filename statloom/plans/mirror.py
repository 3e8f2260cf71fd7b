"""Open-data file mirror: which downloaded files to upload to the shared drive, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources.files import resolve_manifest
from statloom.sources.tables import read_table

CLASSES = ("missing", "on hold", "identical", "upload")


def change_plan(listing: DataFrame, by: str = "md5") -> DataFrame:
    """Class each source file: missing, on hold, identical (a mirror copy in the same folder and
    name has the same md5, or size) or upload, first rule that holds.

    The copies are reduced to distinct (folder, name, fingerprint) before the join, so a file
    with many copies never multiplies its source row.
    """
    if by not in ("md5", "size"):
        raise ValueError("by must be 'md5' or 'size'")
    fp = "md5" if by == "md5" else "size_bytes"
    src = listing.filter(F.col("location") == "source")
    copies = (
        listing.filter((F.col("location") == "mirror") & F.col(fp).isNotNull())
        .groupBy("folder", "name", F.col(fp).alias("_fp"))
        .agg(F.lit(True).alias("_same"))
    )
    j = src.join(copies, (src["folder"] == copies["folder"]) & (src["name"] == copies["name"])
                 & (src[fp] == copies["_fp"]), "left")
    cls = (
        F.when(src["size_bytes"].isNull(), "missing")
        .when(F.coalesce(src["on_hold"], F.lit(False)), "on hold")
        .when(F.col("_same"), "identical")
        .otherwise("upload")
    )
    return j.select(src["file_id"], src["folder"], src["name"], cls.alias("class"), src["size_bytes"])


def mirror_change_plan(spark: SparkSession, data_dir: str, by: str = "md5") -> DataFrame:
    """Upload decision per downloaded open-data file."""
    return change_plan(read_table(spark, data_dir, "file_listing"), by).drop("size_bytes")


def class_counts(plan: DataFrame) -> DataFrame:
    """Files per class, for the run log."""
    return plan.groupBy("class").agg(F.count(F.lit(1)).alias("files"))


def files_to_upload(plan: DataFrame) -> DataFrame:
    """Only the files classed ``upload``: the work list of a sync."""
    return plan.filter(F.col("class") == "upload")


def upload_volume(plan: DataFrame) -> DataFrame:
    """Files and bytes per destination folder and class."""
    return plan.groupBy("folder", "class").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def mirror_upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per destination folder and change class, to size a mirror sync."""
    return upload_volume(change_plan(read_table(spark, data_dir, "file_listing"), "md5"))


def manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download manifest rows as full source URLs, file names and destinations."""
    return resolve_manifest(read_table(spark, data_dir, "manifest"))


_PLAN_SQL = """
WITH src AS (SELECT * FROM file_listing WHERE location = 'source'),
plan AS (
  SELECT file_id, folder, name, size_bytes,
    CASE WHEN size_bytes IS NULL THEN 'missing'
         WHEN coalesce(on_hold, false) THEN 'on hold'
         WHEN EXISTS (SELECT 1 FROM file_listing m WHERE m.location = 'mirror' AND m.folder = src.folder
                      AND m.name = src.name AND m.md5 = src.md5) THEN 'identical'
         ELSE 'upload' END AS class
  FROM src)
"""
MIRROR_CHANGE_PLAN_SQL = _PLAN_SQL + "SELECT file_id, folder, name, class FROM plan"
MIRROR_UPLOAD_VOLUME_SQL = _PLAN_SQL + """
SELECT folder, class, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes FROM plan GROUP BY folder, class
"""
MANIFEST_URLS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(source1, '^\s+|\s+$', '', 'g') AS host, regexp_replace(source2, '^\s+|\s+$', '', 'g') AS path,
         regexp_replace(destination, '^\s+|\s+$', '', 'g') AS destination FROM manifest),
u AS (SELECT host, CASE WHEN host = '' OR host = 'NA' OR host IS NULL THEN path
                        ELSE 'https://storage.' || host || '.gov.my/' || path END AS url, destination FROM t)
SELECT host, url, regexp_extract(url, '[^/]*$') AS file_name, destination FROM u
"""
