"""Merkle manifest of a corpus: one digest that vouches for every document, and a proof for each.

The leaves of a language, in document order, have ranks.  Every node of its tree carries the interval of
ranks that it covers.  Levels have intervals of a fixed width, so the ancestors of a node are found by
joining on the level and the bucket that the interval starts in, and are those that contain it.
Within an ancestor's interval, what the node doesn't cover belongs to its siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's FIELDS, each with its length in bytes; ``replaced`` gives other values for some."""
    parts = []
    for name in FIELDS:
        text = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, held) with the interval [lo, hi) of their rank in the tree, and its number of leaves ``n``.

    The rows are sorted in ranges, so a tree may have any number of them.  A rank is the position
    in its range plus the rows of the tree in earlier ranges.
    """
    placed = leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "digest").withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("at", 33)), "manifest-leaves")
    ranges = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = ranges.selectExpr("tree as _tree", "part as _part", "first", "sum(rows) over (partition by tree order by part) - rows as before",
                               "sum(rows) over (partition by tree) as n")
    return placed.join(before, F.expr("tree <=> _tree and part = _part")).selectExpr(
        "tree", "n", "before + at - first as lo", "before + at - first + 1 as hi", "digest", "key", "held")


def parents(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The nodes of ``level`` over those below: interval, children in order, and the children's common digest.

    The only leaf of a tree has nothing above it, and comes back as a node with its own digest.
    """
    child = F.struct("lo", "hi", "digest", *carried)
    together = nodes.groupBy("tree", "n", F.expr(f"lo div {FANOUT**level}").alias("bucket")).agg(F.array_sort(F.collect_list(child)).alias("kids"))
    return together.selectExpr("tree", "n", "kids[0].lo as lo", "kids[size(kids) - 1].hi as hi", "kids",
                               "if(n = 1, kids[0].digest, sha2(array_join(kids.digest, ''), 256)) as digest")


def beside(kids: str, own: str) -> str:
    """SQL for the digests before and after the interval of ``own`` among the nodes ``kids``."""
    return (f"struct(array_join(filter({kids}, k -> k.hi <= {own}.lo).digest, '') as left,"
            f" array_join(filter({kids}, k -> k.lo >= {own}.hi).digest, '') as right)")


def families(leaves: DataFrame) -> DataFrame:
    """(tree, top, kids, way): neighbouring leaves, what lies beside the way from them to the top, and the top's digest."""
    lowest = stored(parents(ranked(leaves), 1, "key", "held"), "manifest-families")
    nodes, above, level = [lowest.drop("kids")], [], 1
    longest = lowest.agg(F.max("n")).first()[0] or 0
    while longest > FANOUT**level:
        nodes_below, level = nodes[-1].where(f"n > {FANOUT**level}"), level + 1
        above.append(stored(parents(nodes_below, level).withColumn("level", F.lit(level)), "manifest-nodes"))
        nodes.append(above[-1].drop("kids", "level"))
    # the top covers all leaves of its tree
    tops = stored(reduce(DataFrame.unionByName, nodes).where("lo = 0 and hi = n").selectExpr("tree as _tree", "digest as top"), "manifest-tops")
    if above:
        bucket = f"lo div cast(power({FANOUT}, level) as bigint) as bucket"
        climbing = lowest.selectExpr("tree as _tree", "struct(lo, hi) as own", "lo", f"explode(sequence(2, {level})) as level").selectExpr(
            "_tree", "own", "level as _level", bucket.replace("bucket", "_bucket"))
        joined = climbing.join(reduce(DataFrame.unionByName, above).selectExpr("*", bucket), F.expr(
            "_tree <=> tree and _level = level and _bucket = bucket and lo <= own.lo and own.hi <= hi"))
        # the child that contains the family is on its way; the others are siblings
        joined = joined.withColumn("passed", F.expr("filter(kids, k -> k.lo <= own.lo and own.hi <= k.hi)[0]"))
        ways = joined.groupBy("_tree", "own.lo").agg(F.expr(f"array_sort(collect_list(struct(level, {beside('kids', 'passed')} as beside))).beside").alias("way"))
        lowest = lowest.join(ways.withColumnRenamed("lo", "_lo"), F.expr("tree <=> _tree and lo = _lo"), "left").drop("_tree", "_lo")
    else:
        lowest = lowest.withColumn("way", F.expr("cast(array() as array<struct<left:string,right:string>>)"))
    return lowest.join(tops, F.expr("tree <=> _tree")).select("tree", "top", "n", "kids", "way")


def path(own: str) -> str:
    """SQL for what lies beside the way from the leaf ``own`` of a family to the top of its tree."""
    return f"concat(if(n > 1, array({beside('kids', own)}), array()), coalesce(way, array()))"


def manifest(docs: DataFrame, held: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs`` (FIELDS).

    Every eight neighbours of a level, the last ones fewer, have a parent; what remains at the top of a
    language is its subroot.  The subroots, in order of the language, are the leaves of a tree whose top is
    the root.  The proof of a document is the digests beside its way to the root.  ``held`` is the leaf
    digest of the copy to be verified, by default the document's own: folding the proof into it gives the
    root again only if the copy is intact.

    A null field has its own mark.  Null languages and ids come first in their order, and rows that share
    an id are ordered by their digest.  No rows give no rows; other columns are ignored.
    """
    leaf = leaf_digest()
    languages = families(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf.alias("digest"), (leaf if held is None else held).alias("held")))
    subroots = languages.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("held")).distinct()
    roots = stored(families(subroots).selectExpr("n", "kids", "way", "top as root", "explode(kids) as own").selectExpr(
        "own.key as _lang", "root", f"{path('own')} as rest"), "manifest-roots")  # a row per language
    each = languages.join(roots, F.expr("tree <=> _lang")).selectExpr("*", "explode(kids) as own").withColumn("path", F.expr(f"concat({path('own')}, rest)"))
    return each.selectExpr(
        "own.key as doc_id", "own.digest as leaf", "top as subroot", "root",
        "sha2(array_join(transform(path, x -> concat(x.left, x.right)), ''), 256) as proof_sha256",
        "aggregate(path, own.held, (below, x) -> sha2(concat(x.left, below, x.right), 256)) as folded_root").withColumn(
        "verified", F.expr("folded_root = root"))
