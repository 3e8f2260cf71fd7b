"""Exact similarity join of texts on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a threshold.  The join works in
bands of set size.  Linked sets of a band differ in at most d shingles, so when the hash range is cut
into more than d parts, the sets are equal in some part.  Sets that share an equal part meet in a
tile.  There a hashed bitmap (the parity of the shingles in each slot) gives an upper bound of the
overlap from its bit count, and what passes is decided by intersecting the sorted shingle arrays.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.links import components, tile_edges, tiled
from statloom.llm.rows import mapped
from statloom.session import stored
from statloom.llm.words import mixed, shingles

ROWS_PER_TILE = 4096
SHINGLES_PER_TILE = 4_000_000


def band_start(band: int) -> int:
    """Bands of set size grow by half each."""
    return int(1.5**band)


def band_of(size: int) -> int:
    band = max(0, int(np.log(size) / np.log(1.5)) - 1)
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def cut(band: int, threshold: Fraction) -> tuple[int, int]:
    """The number of shingles in which linked sets of a band may differ, and the number of parts.

    There are enough parts that nearly every set has shingles in more of them than may differ.
    """
    differ = int((band_start(band + 1) - 1) * (1 - threshold) / threshold)
    parts, size = differ + 1, band_start(band)
    while differ and parts < 4 * size:
        empty = np.exp(-size / parts)
        spread = np.sqrt(parts * empty * max(0, 1 - (1 + size / parts) * empty))
        if parts * (1 - empty) - 4 * spread > differ:
            break
        parts += 1
    return differ, parts


def part_keys(found: np.ndarray, threshold: Fraction) -> np.ndarray:
    """A key per part of the set, in each band where a partner of the same or a smaller size can be.

    Empty parts are equal in unrelated sets.  A set that has shingles in more parts than may differ is equal to
    each partner in one of those, and leaves out its empty parts.
    """
    size, keys = len(found), []
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(found ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)))
    for band in range(band_of(-(-size * threshold.numerator // threshold.denominator)), band_of(size) + 1):
        differ, parts = cut(band, threshold)
        if differ:  # below, only equal sets link
            edges = (np.arange(1, parts, dtype=np.float64) / parts * 2.0**64).astype(np.uint64)
            at = np.concatenate(([0], np.searchsorted(found, edges), [size]))
            own = mixed(total[at[1:]] - total[at[:-1]] + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
            filled = at[1:] > at[:-1]
            keys.append(own[filled] if filled.sum() > differ else own)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def bitmap(found: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Parity bits, about four for each shingle in which linked sets may differ."""
    width = 1 << max(6, int(4 * len(found) * (1 - threshold) / threshold).bit_length())
    slots = (mixed(found + np.uint64(0x632BE5AB)) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=width) & 1).astype(np.uint8)).view(np.uint64)


def may_link(bits: list, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, threshold: Fraction) -> np.ndarray:
    """False where the bitmaps prove that too few shingles are shared."""
    a, b = sizes[i], sizes[j]
    allowed = (a + b) * float((1 - threshold) / (1 + threshold)) + 1e-6
    passed = np.minimum(a, b) * threshold.denominator >= np.maximum(a, b) * threshold.numerator
    widths = np.array([len(x) for x in bits])
    low = np.minimum(widths[i], widths[j])
    for width in np.unique(low[passed]):
        at = np.flatnonzero(passed & (low == width))
        used, where = np.unique(np.concatenate((i[at], j[at])), return_inverse=True)
        # a wider bitmap folds to the narrower width: slot numbers lose their top bits
        folded = np.stack([np.bitwise_xor.reduce(bits[k].reshape(-1, width)) for k in used])
        for part in np.array_split(np.arange(len(at)), len(at) * width // (1 << 22) + 1):
            differing = np.bitwise_count(folded[where[part]] ^ folded[where[len(at) + part]]).sum(1, dtype=np.int64)
            passed[at[part]] = differing <= allowed[at[part]]
    return passed


def similar_documents(docs: DataFrame, words: int = 3, threshold: Fraction = Fraction(9, 10)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Letters A-Z count as a-z.  A text with fewer than ``words`` words is one shingle; an empty or
    null text has none and links with nothing.  Equal sets always link, repeated rows included.
    A null doc_id keeps its row with a null component.  Other columns are ignored.
    """
    schema = "n_shingles long, set_hash long, keys array<long>, bits binary"

    def sets(frames):
        import pandas as pd

        for frame in frames:
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                found = shingles((text or "").encode(), words, fold_case=True)
                whole = int(mixed(found).sum(dtype=np.uint64).astype(np.int64))
                keys, bits = (part_keys(found, threshold), bitmap(found, threshold)) if len(found) else (found, found)
                out.append((doc_id, len(found), whole, keys.view(np.int64), bits.tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_hash", "keys", "bits"])

    described = stored(mapped(docs.select("doc_id", "text"), sets, schema), "shingle-sets")
    firsts = stored(described.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("node")), "distinct-sets")
    # equal sets are one node from here on
    nodes = described.dropDuplicates(["doc_id"]).join(firsts.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    # most parts occur once, and only the others travel again
    rows = nodes.select(F.col("doc_id").alias("node"), F.explode("keys").alias("part"))
    rows = stored(rows.withColumn("_n", F.count("*").over(Window.partitionBy("part"))).where("_n > 1").drop("_n"), "shared-parts")
    signed = tiled(rows, "part", F.lit(1), ROWS_PER_TILE).join(
        described.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "n_shingles", "bits"), "node")

    def unpacked(frame):
        return [np.frombuffer(x, np.uint64) for x in frame["bits"]], frame["n_shingles"].to_numpy()

    candidates = components(tile_edges(
        signed.select("tile", "node", "n_shingles", "bits"), unpacked,
        lambda ready, i, j: may_link(*ready, i, j, threshold), chunk=50_000))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").dropDuplicates(["node"])
    grouped = candidates.join(described.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"]), "node")
    grouped = tiled(grouped, "component", F.col("n_shingles"), SHINGLES_PER_TILE).select("tile", "node").join(texts, "node")

    def arrays(frame):
        found = [shingles(x.encode(), words, fold_case=True) for x in frame["text"]]
        return found, [bitmap(x, threshold) for x in found], np.array([len(x) for x in found])

    def intersect(ready, i, j):
        found, bits, sizes = ready
        passed = may_link(bits, sizes, i, j, threshold)
        for k in np.flatnonzero(passed):
            a, b = found[i[k]], found[j[k]]
            shared = len(a) + len(b) - len(np.union1d(a, b))
            passed[k] = shared * threshold.denominator >= (len(a) + len(b) - shared) * threshold.numerator
        return passed

    linked = components(tile_edges(grouped, arrays, intersect, chunk=256))
    classes = firsts.join(linked, "node", "left").select(
        "n_shingles", "set_hash", F.coalesce("component", "node").alias("component_id"))
    return described.join(classes, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group of similar documents, with all columns.

    Rows that repeat a kept doc_id, and rows without one, are kept.
    """
    firsts = similar_documents(docs, words=5, threshold=Fraction(8, 10)).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(firsts, docs["doc_id"] == F.col("_first"), "left_semi").union(docs.where("doc_id is null"))
