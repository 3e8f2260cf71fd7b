import pytest

from statloom.plans import mirror


def test_rerun_after_upload_has_nothing_to_upload(spark, sf001):
    from pyspark.sql import functions as F
    listing = spark.read.parquet(f"{sf001}/file_listing.parquet")
    plan = mirror.change_plan(listing)
    uploaded = (mirror.files_to_upload(plan).join(listing.select("file_id", "md5", "modified_at", "on_hold"), "file_id")
                .select((F.col("file_id") + 10_000_000).alias("file_id"), F.lit("mirror").alias("location"),
                        "folder", "name", "size_bytes", "md5", "modified_at", F.lit(None).cast("boolean").alias("on_hold")))
    after = mirror.change_plan(listing.unionByName(uploaded))
    assert mirror.files_to_upload(after).count() == 0


def test_manifest_odd_rows(spark):
    rows = [("NA", " https://x.example/a/b.csv\t", " d "), ("  ", "u/v.csv", "e"), ("data ", " p/q.parquet ", "f\n")]
    out = mirror.resolve_manifest(spark.createDataFrame(rows, "source1 string, source2 string, destination string")).collect()
    assert [(r.url, r.file_name, r.destination) for r in out] == [
        ("https://x.example/a/b.csv", "b.csv", "d"), ("u/v.csv", "v.csv", "e"),
        ("https://storage.data.gov.my/p/q.parquet", "q.parquet", "f")]
