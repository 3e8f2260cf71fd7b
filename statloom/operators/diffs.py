"""Before/after table diffs: row-count changes per key, changed cells and a one-line summary.

Both sides must already carry normalised key columns; callers decide what "the first row of
a key" means by passing an order column.  Everything is computed with partial aggregations
and one full outer join on the key, so a key repeated on many rows costs one counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import null_safe_join

ABS_TOL = 1e-6
REL_TOL = 1e-9


def key_counts(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``nb`` rows before and ``na`` rows after (NULL when the key is absent on a side)."""
    b = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb"))
    a = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("na"))
    return null_safe_join(b, a, keys, "full")


def row_changes(before: DataFrame, after: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Per period: rows removed, added, de-duplicated and newly duplicated; all-zero periods dropped."""
    kc = key_counts(before, after, keys)
    both = F.col("nb").isNotNull() & F.col("na").isNotNull()
    out = kc.groupBy(period).agg(
        F.sum(F.when(F.col("na").isNull(), F.col("nb")).otherwise(0)).cast("bigint").alias("removed"),
        F.sum(F.when(F.col("nb").isNull(), F.col("na")).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when(both, F.greatest(F.col("nb") - F.col("na"), F.lit(0))).otherwise(0)).cast("bigint").alias("dupes_removed"),
        F.sum(F.when(both, F.greatest(F.col("na") - F.col("nb"), F.lit(0))).otherwise(0)).cast("bigint").alias("dupes_added"),
    )
    return out.filter("removed + added + dupes_removed + dupes_added > 0")


def first_per_key(df: DataFrame, keys: list[str], values: list[str], order: str | None = None) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    Without an order any row may stand for the key; the smallest non-NULL value of each column
    is taken so the choice is repeatable.
    """
    if not order:
        return df.groupBy(*keys).agg(*[F.min(v).alias(v) for v in values])
    packed = F.struct(*[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def value_changes(before: DataFrame, after: DataFrame, keys: list[str], values: list[str],
                  before_order: str | None = None, after_order: str | None = None) -> DataFrame:
    """One row per shared key and numeric column whose first-row values differ.

    Equal when both are NULL or ``abs(old - new) <= 1e-6 + 1e-9 * abs(new)``.
    """
    b = first_per_key(before, keys, values, before_order)
    a = first_per_key(after, keys, values, after_order)
    b = b.select(*keys, *[F.col(v).cast("double").alias(f"old_{v}") for v in values])
    a = a.select(*keys, *[F.col(v).cast("double").alias(f"new_{v}") for v in values])
    j = null_safe_join(b, a, keys, "inner")
    cells = F.array(*[
        F.struct(F.lit(v).alias("column"), F.col(f"old_{v}").alias("old"), F.col(f"new_{v}").alias("new"))
        for v in values
    ])
    long = j.select(*keys, F.inline(cells))
    same = (F.col("old").isNull() & F.col("new").isNull()) | (
        F.abs(F.col("old") - F.col("new")) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(F.col("new"))
    )
    return long.filter(~F.coalesce(same, F.lit(False)))


def summary(before: DataFrame, after: DataFrame, keys: list[str], values: list[str],
            before_order: str | None = None, after_order: str | None = None) -> DataFrame:
    """One row: live, new, removed, added, dupes_removed, values_changed (cells).

    A table compared with itself gives zero removed, added, dupes_removed and values_changed.
    """
    kc = key_counts(before, after, keys).agg(
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("live"),
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("new"),
        F.coalesce(F.sum(F.when(F.col("na").isNull(), F.col("nb"))), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.sum(F.when(F.col("nb").isNull(), F.col("na"))), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.sum(F.when(F.col("na").isNotNull() & F.col("nb").isNotNull(),
                                F.greatest(F.col("nb") - F.col("na"), F.lit(0)))), F.lit(0)).cast("bigint").alias("dupes_removed"),
    )
    changed = value_changes(before, after, keys, values, before_order, after_order).agg(
        F.count(F.lit(1)).cast("bigint").alias("values_changed")
    )
    return kc.withColumn("values_changed", changed.scalar())
