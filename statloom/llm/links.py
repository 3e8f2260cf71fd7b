"""Links between rows: bounded comparison tiles, spanning edges inside a task, components across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import cut_lineage


PAIRS = 50_000  # pairs compared at a time


def roots(count: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..count-1 the smallest node that the pairs (left, right) connect each to."""
    labels = np.arange(count) if labels is None else labels
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return labels
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels != (up := labels[labels])).any():
            labels = up


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node each can reach.

    Alternates two star rewrites until the edges are stars around the smallest node.  Every step
    is a minimum per node, combined before the shuffle, and a join, so a node with very many
    neighbours is never gathered in one task.  Nulls and self-links are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b")
    links, before = cut_lineage(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = cut_lineage(small.union(lowest).distinct())


def tiled(rows: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """Rows of each key in tiles of bounded weight such that every pair of a key meets in a tile.

    Keys with one row are dropped.  Keys up to ``limit`` give one tile; heavier ones are split into
    blocks by hash, and a tile holds two blocks.  Keys with the same rows give the same pairs, so one of
    them is enough.  Adds ``tile``; needs a column ``node`` that is unique within a key.
    """
    members = [F.count("*").alias("_n"), F.min("node").alias("_low"), F.max("node").alias("_high"), F.bit_xor(F.xxhash64("node")).alias("_all")]
    sizes = rows.groupBy(key).agg(F.sum(weight).alias("_w"), *members).where("_n > 1")
    sizes = sizes.groupBy("_n", "_w", "_low", "_high", "_all").agg(F.min(key).alias(key)).select(key, "_n", "_w")
    blocks = F.greatest(F.ceil(F.col("_w") / limit), F.lit(1)).cast("int")
    dealt = rows.join(sizes, key).withColumn("_k", blocks).withColumn("_b", F.expr("pmod(xxhash64(node), _k)"))
    dealt = dealt.withColumn("_o", F.explode(F.expr("if(_k = 1, array(0), filter(sequence(0, _k - 1), o -> o <> _b))")))
    return dealt.withColumn("tile", F.xxhash64(key, F.least("_b", "_o"), F.greatest("_b", "_o"))).drop(
        "_n", "_w", "_k", "_b", "_o")


def tile_edges(tiles: DataFrame, prepare: Callable, same: Callable, chunk: int) -> DataFrame:
    """Spanning edges (a, b) of the pairs in each tile for which ``same`` holds.

    ``prepare(frame)`` turns a chunk's rows into what ``same(prepared, i, j)`` compares; i and j are
    arrays of row positions.  Pairs that earlier links already connect are not compared again.  A
    task reads whole tiles, at least ``chunk`` rows at a time if it has them.
    """

    def run(frames: Iterator) -> Iterator:
        import pandas as pd

        def edges(frame):
            tile, (node, ids) = frame["tile"].to_numpy(), pd.factorize(frame["node"], sort=True)
            ends = np.flatnonzero(np.append(tile[1:] != tile[:-1], True))
            last = np.repeat(ends, np.diff(ends, prepend=-1))
            row, ready, labels, step, held = np.arange(len(frame)), prepare(frame), np.arange(len(ids)), 0, []
            while len(row):
                step += 1
                row = row[row + step <= last[row]]
                i = row[labels[node[row]] != labels[node[row + step]]]
                held.append((i, i + step))
                # neighbours first; the more rows have been compared, the more pairs are taken at once
                if not len(row) or sum(len(i) for i, _ in held) >= PAIRS or step < 4:
                    i, j = map(np.concatenate, zip(*held, strict=True))
                    apart = labels[node[i]] != labels[node[j]]
                    i, j, held = i[apart], j[apart], []
                    linked = same(ready, i, j) if len(i) else apart[:0]
                    labels = roots(len(ids), node[i[linked]], node[j[linked]], labels)
            linked = np.flatnonzero(labels != np.arange(len(ids)))
            return pd.DataFrame({"a": np.asarray(ids)[linked], "b": np.asarray(ids)[labels[linked]]})

        held: list = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= chunk:
                frame = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(frame["tile"].to_numpy(), frame["tile"].iloc[-1]))
                if cut:
                    yield edges(frame[:cut].reset_index(drop=True))
                held = [frame[cut:]]
        if held:
            yield edges(pd.concat(held, ignore_index=True))

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(run, "a long, b long")
