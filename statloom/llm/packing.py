"""Best-fit packing of documents into token sequences of a fixed length.

Only the number of pieces of each length matters for where they go, so the plan is made on that
histogram, which has at most one entry per length whatever the size of the corpus.  First, sets of
pieces that provably are in some best packing are fixed (the dominance criterion of Martello and
Toth); the rest goes largest first into the fullest sequence that still has room.  Each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.encoding import encoder
from statloom.llm.rows import mapped
from statloom.session import stored

CHUNK = 500  # documents encoded at a time


def fixed_sets(left: Counter, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets that dominate every other set with their largest piece; takes them out of ``left``.

    A pair that fills a sequence dominates.  So does the largest piece alone if nothing fits beside
    it, and with the largest partner that fits if no two do.
    """
    for large in sorted(left, reverse=True):
        small = capacity - large
        if 0 < small <= large and (n := min(left[large], left[small]) if small < large else left[large] // 2):
            left.subtract({large: n} if small == large else {large: n, small: n})
            left[large] -= n * (small == large)
            yield (large, small), n
    lengths = sorted(+left)
    while lengths:
        large, least = lengths[-1], lengths[0]
        two = 2 * least if left[least] > 1 else least + (lengths[1] if len(lengths) > 1 else capacity)
        if large + least > capacity:
            yield (large,), left.pop(lengths.pop())
        elif large + two > capacity and large != least and len(lengths) > 1:
            partner = next(x for x in reversed(lengths) if large + x <= capacity and (x < large or left[large] > 1))
            n = min(left[large], left[partner]) if partner < large else left[large] // 2
            left[large] -= n
            left[partner] -= n
            yield (large, partner), n
            lengths = [x for x in lengths if left[x]]
        else:
            return


def best_fit(left: Counter, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Largest pieces first, each into the open sequence with the least room that takes it."""
    room: dict[int, list] = defaultdict(list)  # by room left: (pieces in it, number of such sequences)
    for length in sorted(+left, reverse=True):
        n = left[length]
        while n:
            space = min((r for r, groups in room.items() if groups and r >= length), default=capacity)
            inside, count = room[space].pop() if room[space] else ((), n)
            each = min(space // length, n)
            used = min(count, n // each)
            if count > used and inside:
                room[space].append((inside, count - used))
            room[space - each * length].append((inside + (length,) * each, used))
            n -= used * each
    for groups in room.values():
        yield from groups


def placements(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs (length, first rank, sequence, offset): successive ranks of a length go to successive sequences."""
    left, ranks, runs, sequence = Counter(counts), Counter(), [], 0
    for plan in (fixed_sets(left, capacity), best_fit(left, capacity)):
        for inside, count in plan:
            offset = 0
            for length in inside:
                runs.append((length, ranks[length], sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (in its document), length, ids_crc32, sequence_id,
    offset, and with ``keep_ids`` the ids.  A document ends with ``end_id``; a null or empty text is
    that id alone.  Only documents longer than a sequence are cut.  Repeated rows are packed again,
    null doc_ids are kept, and no rows give no pieces.  Other columns are ignored.
    """
    schema = "piece int, start long, length long, ids_crc32 long, part int, turn long" + ", ids array<int>" * keep_ids

    def pieces(frames: Iterator) -> Iterator:
        from zlib import crc32

        import pandas as pd

        encode, part, turns = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for whole in frames:
            for at in range(0, len(whole), CHUNK):
                frame, rows, kept = whole[at:at + CHUNK], [], []
                for row, ids in enumerate(encode([x or "" for x in frame["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), size)):
                        data = ids[start:start + size]
                        rows.append((row, piece, start // 4, len(data) // 4, crc32(data), part, turns[len(data)]))
                        turns[len(data)] += 1
                        if keep_ids:
                            kept.append(np.frombuffer(data, "<i4"))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "turn"])
                out["doc_id"] = frame["doc_id"].array.take(out["doc_id"].to_numpy())
                yield out.assign(ids=kept) if keep_ids else out

    cut = stored(mapped(docs.select("doc_id", "text"), pieces, schema), "pieces")
    parts = stored(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {length: n for length, n in parts.groupBy("length").agg(F.sum("n")).collect()}  # at most ``capacity`` rows
    runs = placements(counts, capacity)
    keys = (runs[:, 0] << 44) + runs[:, 1]

    def placed(frames: Iterator) -> Iterator:
        for frame in frames:
            rank = (frame["length"].to_numpy() << 44) + frame.pop("before").to_numpy() + frame.pop("turn").to_numpy()
            run = np.searchsorted(keys, rank, "right") - 1
            frame["sequence_id"], frame["offset"] = runs[run, 2] + rank - keys[run], runs[run, 3]
            yield frame

    earlier = Window.partitionBy("length").orderBy("part")
    before = parts.select("length", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    shape = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return mapped(cut.join(before, ["length", "part"]).select(*columns, "before", "turn"), placed, shape + ", sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, from pieces that kept their ids."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda x: x["ids"])).alias("ids"))
