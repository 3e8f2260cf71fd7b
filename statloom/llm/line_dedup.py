"""Boilerplate lines of a site: lines that a large share of its pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.session import stored

RATIO = 0.1  # share of a site's pages above which a line is boilerplate
COPIED = 0.7  # share of its lines that other pages also have, above which a page is a changed copy


def boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO) -> DataFrame:
    """(site, lines): hashes of each site's boilerplate lines.

    A line counts once per page.  Copies would turn all of their own lines into boilerplate, so pages with
    the same text count as one, and pages that consist mostly of lines from elsewhere on the site, as changed copies
    do, don't count at all.  The remaining pages decide: two of them are enough to repeat a line.

    A site can't have more boilerplate lines than its pages have lines on average, divided by ``ratio``, so the list stays
    short however many pages there are.
    """
    lines = F.expr(r"array_distinct(transform(filter(split(text, '\n'), x -> x rlike '[^ \\t\\r\\f\\x0B]'), x -> xxhash64(x)))")
    pages = docs.where("text is not null").select(F.xxhash64(site).alias("key"), F.col(site).alias("site"), F.xxhash64("text").alias("page"), lines.alias("lines"))
    pages = stored(pages.dropDuplicates(["site", "page"]), "site-pages")
    each = pages.select("key", "page", F.size("lines").alias("size"), F.explode("lines").alias("line"))
    repeated = stored(each.groupBy("key", "line").agg(F.count("*").alias("having")).where("having > 1").select("key", "line"), "repeated-lines")
    copies = each.join(repeated, ["key", "line"]).groupBy("key", "page").agg(F.count("*").alias("shared"), F.min("size").alias("size"))
    copies = stored(copies.where(F.col("shared") > COPIED * F.col("size")).select("key", "page"), "changed-copies")
    counted = pages.join(copies, ["key", "page"], "left_anti")
    totals = counted.groupBy("key").agg(F.first("site").alias("site"), F.count("*").alias("pages"))
    counts = counted.select("key", F.explode("lines").alias("line")).groupBy("key", "line").agg(F.count("*").alias("having")).where("having > 1")
    return counts.join(totals, "key").where(F.col("having") > ratio * F.col("pages")).groupBy("site").agg(F.collect_set("line").alias("lines"))


def without_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO) -> DataFrame:
    """``docs`` (text, and the site's column) without boilerplate lines; adds ``lines_dropped``.

    Blank lines stay.  Null texts stay null, pages without a site are a site of their own, and all rows
    and other columns are kept, except for an older ``lines_dropped``, which is replaced.
    """
    # stored first: the planner then knows the size, and broadcasts the list only if it is small
    known = stored(boilerplate(docs, site, ratio), "boilerplate").toDF("_site", "_lines")
    kept = F.expr(r"filter(split(text, '\n'), x -> not array_contains(_lines, xxhash64(x)))")
    joined = docs.join(known, docs[site].eqNullSafe(F.col("_site")), "left").withColumn(
        "_kept", F.when(F.col("_lines").isNotNull() & F.col("text").isNotNull(), kept))
    dropped = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("_kept"))
    return joined.withColumn("lines_dropped", dropped).withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(
        F.col("text"))).select(*[c for c in docs.columns if c != "lines_dropped"], "lines_dropped")
