"""Near-duplicate vectors within a label, found through an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codes is a cell of a product grid.
A vector walks along the codes of both halves at once, in the order of the least distance at which a
partner could lie in their cell, and stops where a partner would be too far away to link.  So it visits every
cell that can hold one, and the links are complete.  The vectors of the visited cells are then compared exactly.

The codebooks grow with the square root of the table.  Twice the codes halve the vectors that one is
compared with and double the cells that it visits, so both grow alike, and more slowly than all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.links import components, roots
from statloom.session import stored

SAMPLE = 8192  # vectors, first in the order of a hash, that the codebooks are fitted to
CODES = 8, SAMPLE // 16  # fewest and most codes of a half: the grid has the square of their number of cells
ROWS_PER_CELL = 10_000  # distinct vectors for each cell of the grid: about there a visit costs as much as it saves
BLOCK = 1024  # vectors of a cell, or visitors, compared at a time


def codebook(points: np.ndarray, codes: int, rounds: int = 15) -> np.ndarray:
    """Centres of the points by Lloyd's method; fewer than ``codes`` if there are fewer points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(3).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        nearest = squares(points, centres).argmin(1)
        centres = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def least_moves(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each point, and the squared distance it must at least move to get any other code."""
    distance = squares(points, centres)
    own = distance.argmin(1)
    between = np.sqrt(squares(centres, centres)[own])
    gap = distance - distance[np.arange(len(points)), own][:, None]
    return own, np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of codes whose distances in both halves add up to at most ``reach``, nearest first.

    The codes of each half are sorted, so behind every code of the first half the walk along the second one ends early.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    ends = np.searchsorted(second[b], reach - first[a], side="right")
    i = np.repeat(np.arange(len(a)), ends)
    j = np.arange(len(i)) - np.repeat(np.cumsum(ends) - ends, ends)
    i, j = a[i], b[j]
    order = np.argsort(first[i] + second[j], kind="stable")
    return i[order], j[order]


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and their cosine, in double precision, reaches
    ``threshold``.  Null labels, null or zero vectors, other lengths, and null or non-finite components
    link with nothing.  Equal vectors are compared once and counted as often as they occur.  No rows
    give no rows; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    usable = F.expr("""label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))""")
    distinct = stored(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    codes, books = int(np.clip((distinct.count() / ROWS_PER_CELL) ** 0.5, *CODES)), {}
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).collect()
    for size in {len(x[0]) for x in sample}:
        unit = normalised([x[0] for x in sample if len(x[0]) == size])
        books[size] = codebook(unit[:, :size // 2], codes), codebook(unit[:, size // 2:], codes)
    reach = 2 - 2 * threshold + 1e-9  # squared distance of unit vectors that just link

    def visits(frames: Iterator) -> Iterator:
        import pandas as pd

        for frame in frames:
            sizes, cells, units = frame["size"].to_numpy(), np.empty(len(frame), object), np.empty(len(frame), object)
            home = np.zeros(len(frame), np.int64)
            for size in set(sizes.tolist()):
                at = np.flatnonzero(sizes == size)
                unit = normalised(frame["embedding"].iloc[at])
                units[at] = [x.tobytes() for x in unit]
                if size not in books:  # a length that the sample lacks: one cell
                    cells[at] = [np.zeros(1, np.int64)] * len(at)
                    continue
                (a, first), (b, second) = (least_moves(x, book) for x, book in zip((unit[:, :size // 2], unit[:, size // 2:]), books[size], strict=True))
                home[at] = a * codes + b
                for row, k in enumerate(at):
                    i, j = nearest_cells(first[row], second[row], reach)
                    visited = i * codes + j
                    cells[k] = visited[visited >= home[k]]  # a pair meets once, in the cell with the higher number
            yield pd.DataFrame({**frame[["label", "size", "node", "copies"]], "home": home, "cells": cells, "unit": units})

    visited = stored(distinct.select("label", F.size("embedding").alias("size"), "node", "copies", "embedding").mapInPandas(
        visits, "label string, size int, node long, copies long, home long, cells array<long>, unit binary"), "visited-cells")
    visitors = visited.select("label", "size", "node", "home", F.explode("cells").alias("cell"))
    cell = ["label", "size", "cell"]
    sizes = visitors.groupBy(*cell).agg(F.sum(F.expr("int(home = cell)")).alias("inside"), F.count("*").alias("all")).where("inside > 0 and all > 1")
    # visitors and members of a large cell are split into blocks, and each pair of blocks is a task's group
    dealt = visitors.join(sizes, cell).selectExpr(
        *cell, "node", "home = cell as member", f"int(ceil(all / {BLOCK})) as vb", f"int(ceil(inside / {BLOCK})) as mb")
    blocks = dealt.select(*cell, "node", F.lit(False).alias("member"), F.expr("pmod(xxhash64(node), vb)").alias("v"), F.expr("explode(sequence(0, mb - 1))").alias("m")).union(
        dealt.where("member").select(*cell, "node", "member", F.expr("explode(sequence(0, vb - 1))").alias("v"), F.expr("pmod(xxhash64(node), mb)").alias("m")))
    filled = blocks.withColumn("v", F.col("v").cast("int")).join(
        visited.select("node", "copies", "unit", F.col("home").alias("home_here")), "node").withColumn("home_here", F.expr("home_here = cell"))

    def compare(frame):
        import pandas as pd

        inside = frame["member"].to_numpy()
        guests, members = frame[~inside], frame[inside]
        if not len(guests) or not len(members):
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        vectors = [np.frombuffer(b"".join(x["unit"])).reshape(len(x), -1) for x in (guests, members)]
        near = vectors[0] @ vectors[1].T >= threshold
        left, right = guests["node"].to_numpy(), members["node"].to_numpy()
        # two members of this cell meet twice, so one order counts
        near &= ~np.isin(left, frame["node"][frame["home_here"]].to_numpy())[:, None] | (left[:, None] < right)
        ids, where = np.unique(np.concatenate((left, right)), return_inverse=True)
        links = np.bincount(where, np.concatenate((near @ members["copies"].to_numpy(), guests["copies"].to_numpy() @ near)), len(ids))
        i, j = np.nonzero(near)
        root = roots(len(ids), where[:len(left)][i], where[len(left):][j])
        out = pd.DataFrame({"node": ids, "links": links.astype(np.int64), "root": ids[root]})
        return out[out["links"] > 0]

    found = stored(filled.groupBy(*cell, "v", "m").applyInPandas(
        compare, "node long, links long, root long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    same = F.expr("label = _label and embedding = _embedding")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.expr("vec_id <=> component_id"))


def normalised(vectors) -> np.ndarray:
    """Rows of unit length in double precision; scaled first, so that large components don't overflow."""
    rows = np.array([np.asarray(x, float) for x in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))
