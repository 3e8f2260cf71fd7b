"""Hard negatives for anchors of an embedding table: close vectors that carry another label.

Scores are exact integer inner products, found by table lookup instead of multiplication (the method of
the Four Russians).  For every group of eight dimensions an anchor has a table of the sums of all 256
subsets of its components.  A candidate is stored as bit planes, and each byte of a plane picks a subset.
Adding the picked sums of a plane, and doubling from plane to plane, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import stored

SCALE = 256
LARGEST = 1 << 23  # scaled components beyond this could give scores of more than 64 bits
ANCHORS, ROWS = 2048, 4096  # anchors and rows that meet in one task
TABLES = 256  # anchors whose tables are held at a time
CHUNK = 512  # rows scored at a time


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(rows, planes, bytes) of integers (rows, dimensions) in two's complement, the sign first."""
    top = int(np.maximum(values, ~values).max(initial=0)).bit_length()
    planes = (values[:, None, :] >> np.arange(top, -1, -1)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2)


def from_planes(planes: np.ndarray, size: int) -> np.ndarray:
    bits = np.unpackbits(planes, axis=2, count=size).astype(np.int64)
    weight = 1 << np.arange(bits.shape[1] - 1, -1, -1)
    weight[0] *= -1
    return np.einsum("rpd,p->rd", bits, weight)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): per group of eight dimensions the sums of all subsets, by the subset's byte."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T
    sums = np.zeros((len(padded) // 8, 256, len(anchors)), anchors.dtype)
    for bit in range(8):  # the last dimension of a group is the lowest bit of its byte
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[7 - bit::8, None]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """(anchors, rows): the inner product of every anchor with every row."""
    bound = anchors.shape[1] * int(np.abs(anchors).max(initial=0)) << planes.shape[1]
    kind = np.int32 if bound < 1 << 31 else np.int64
    out = np.empty((len(anchors), len(planes)), kind)
    for a in range(0, len(anchors), TABLES):
        sums = subset_sums(anchors[a:a + TABLES].astype(kind))
        for r in range(0, len(planes), CHUNK):
            part = planes[r:r + CHUNK]
            total = np.zeros((len(part), sums.shape[2]), kind)
            for plane in range(part.shape[1]):
                picked = np.zeros_like(total)
                for group, table in enumerate(sums):
                    picked += table[part[:, plane, group]]
                total = picked - 2 * total if plane == 1 else picked + 2 * total  # the first plane is the sign
            out[a:a + TABLES, r:r + CHUNK] = (total if part.shape[1] > 1 else -total).T
    return out


def first_rows(scored: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first ``count`` allowed scores of each row; the highest first, ties by column."""
    if not allowed.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.iinfo(scored.dtype).min
    shown = np.where(allowed, scored, low)
    least = np.partition(shown, -count, axis=1)[:, -count] if shown.shape[1] > count else np.full(len(shown), low)
    i, j = np.nonzero(allowed & (shown >= least[:, None]))
    order = np.lexsort((j, -shown[i, j].astype(np.int64), i))
    i, j = i[order], j[order]
    return tuple(x[np.arange(len(i)) - np.searchsorted(i, i) < count] for x in (i, j))


def prepared(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, size, planes): the rows that take part, as bit planes."""

    def run(frames: Iterator) -> Iterator:
        for frame in frames:
            sizes = frame["embedding"].map(len).to_numpy()
            frame["size"] = sizes.astype(np.int32)
            for size in np.unique(sizes):
                part = frame[sizes == size]
                scaled = np.floor(SCALE * np.stack(part["embedding"].to_numpy()).astype(float))
                fits = (np.abs(scaled) < LARGEST).all(1)
                values = scaled[fits].astype(np.int64)
                planes = bit_planes(values)
                # equal rows of other batches must have the same bytes, so each has as few planes as it needs
                needed = np.frexp(np.maximum(values, ~values).max(1, initial=0).astype(float))[1] + 1
                yield part[fits].drop(columns="embedding").assign(planes=[x[len(x) - n:].tobytes() for x, n in zip(planes, needed, strict=True)])

    usable = F.expr("""vec_id is not null and label is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))""")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
    return rows.mapInPandas(run, "vec_id long, label long, size int, planes binary")


def unpacked(frame) -> np.ndarray:
    """The planes of rows of one size; rows with fewer planes repeat their sign."""
    width, held = -(-int(frame["size"].iloc[0]) // 8), frame["planes"].to_numpy()
    counts = np.array([len(x) for x in held]) // width
    out = np.empty((len(held), counts.max(), width), np.uint8)
    for count in np.unique(counts):
        at = np.flatnonzero(counts == count)
        planes = np.frombuffer(b"".join(held[at]), np.uint8).reshape(-1, count, width)
        out[at, -count:], out[at, :-count] = planes, planes[:, :1]
    return out


def compared(own, others) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of anchors and rows, whether their labels are equal, and their scores; copies of a row are left out."""
    others = others.drop_duplicates().sort_values("vec_id")
    same = own["label"].to_numpy()[:, None] == others["label"].to_numpy()
    return own["vec_id"].to_numpy(), others["vec_id"].to_numpy(), same, scores(unpacked(others), from_planes(unpacked(own), own["size"].iloc[0]))


def meetings(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], find, schema: str) -> DataFrame:
    """``find(anchors, rows)`` over every block of anchors and every block of rows, in bounded groups."""
    a, r = (max(1, -(-n // most)) for n, most in zip(sizes, (ANCHORS, ROWS), strict=True))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, F.expr(f"int(pmod(xxhash64(vec_id), {own_blocks}))")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left, right = dealt(anchors, "_a", a, "_r", r), dealt(rows, "_r", r, "_a", a)
    return left.groupBy("size", "_a", "_r").cogroup(right.groupBy("size", "_a", "_r")).applyInPandas(find, schema)


def first_of_each(found: DataFrame, groups: list[str], count: int) -> DataFrame:
    """The first rows of each group with their rank."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Anchors are the rows for which the SQL condition ``is_anchor`` holds.  Each is paired with its
    ``positives`` best rows of the same label.  For each pair come the ``negatives`` best rows of another
    label that score from ``low`` to ``high`` percent of the positive.  Ties go to the smaller vec_id.

    Rows with a null id or label, a null or empty vector, or null, non-finite or huge components (2**15 or
    more) take no part.  Vectors of different lengths don't meet.  Repeated rows count once; if rows share an
    id only, the anchor is the one with the smallest label and planes.  Other columns are ignored.
    """
    rows = stored(prepared(vectors), "candidate-planes")
    anchors = stored(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "size", "planes")).alias("x")).select("vec_id", "x.*"), "anchors")
    sizes = anchors.count(), rows.count()

    def best(own, others):
        import pandas as pd

        if not len(own) or not len(others):
            return pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, other_ids, same, scored = compared(own, others)
        i, j = first_rows(scored, same & (ids[:, None] != other_ids), positives)
        return pd.DataFrame({"anchor_id": ids[i], "vec_id": other_ids[j], "score": scored[i, j].astype(np.int64)})

    found = meetings(anchors, rows, sizes, best, "anchor_id long, vec_id long, score long")
    pairs = stored(first_of_each(found, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("wanted"))
    wanted = wanted.withColumn("wanted", F.array_distinct("wanted"))

    def between(own, others):
        import pandas as pd

        out = [pd.DataFrame({"anchor_id": [], "positive_score": [], "vec_id": [], "score": []}).astype("int64")]
        if len(own) and len(others):
            ids, other_ids, same, scored = compared(own, others)
            for turn in range(own["wanted"].map(len).max()):
                at = np.flatnonzero(own["wanted"].map(len).to_numpy() > turn)
                positive = np.array([own["wanted"].iloc[k][turn] for k in at], np.int64)
                least, most = -(-low * positive // 100), high * positive // 100
                inside = ~same[at] & (scored[at] >= least[:, None]) & (scored[at] <= most[:, None])
                i, j = first_rows(scored[at], inside, negatives)
                out.append(pd.DataFrame({"anchor_id": ids[at[i]], "positive_score": positive[i], "vec_id": other_ids[j], "score": scored[at[i], j].astype(np.int64)}))
        return pd.concat(out, ignore_index=True)

    found = meetings(anchors.join(wanted, "vec_id"), rows, sizes, between, "anchor_id long, positive_score long, vec_id long, score long")
    chosen = first_of_each(found, ["anchor_id", "positive_score"], negatives)
    return pairs.join(chosen, ["anchor_id", "positive_score"]).selectExpr(
        "anchor_id", "positive_id", "rank", "vec_id as negative_id", "positive_score", "score as negative_score")
