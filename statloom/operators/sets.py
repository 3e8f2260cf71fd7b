"""Set operations: drifted unions, history splices, multiset equality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def union_drifted(frames: list[DataFrame]) -> DataFrame:
    """Union all by name; columns absent from a frame are NULL (cast columns before calling)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def splice_history(legacy: DataFrame, current: DataFrame, before: Column) -> DataFrame:
    """Legacy rows satisfying ``before`` (the period before the cut-over), plus the current feed."""
    return union_drifted([legacy.filter(before), current])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality regardless of order; NULL equals NULL.  Two anti-joins with counts."""
    if [c.lower() for c in a.columns] != [c.lower() for c in b.columns]:
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
