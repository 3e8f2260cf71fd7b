"""Join helpers: null-safe equi-joins, checked one-to-one joins and chained topic joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which NULL matches NULL (pandas' merge semantics).

    The right side's keys are renamed first, so self-joins stay unambiguous; the result keeps
    the left side's key columns (for ``full`` joins, the coalesce of both sides).
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(renamed, on, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        return joined.select(
            *[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not (c.startswith("__r_") and c[4:] in keys)],
        )
    return joined.drop(*[f"__r_{k}" for k in keys])


def enrich(df: DataFrame, extra: DataFrame, keys: list[str], suffix: str = "_extra") -> DataFrame:
    """Left join on those of ``keys`` that both sides have, NULL matching NULL.

    So rows of a whole state find what is stated for the state, and figures without a district apply to all of them.  Other
    columns that both sides have come from ``extra`` under their name with ``suffix``.
    """
    shared = [k for k in keys if k in df.columns and k in extra.columns]
    renamed = extra.withColumnsRenamed({c: c + suffix for c in extra.columns if c in df.columns and c not in shared})
    return null_safe_join(df, renamed, shared, "left")


def join_one_to_one(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join that fails when either side repeats a key."""
    from statloom.operators.gates import duplicate_keys, raise_if_any

    raise_if_any(duplicate_keys(left, keys), f"duplicate keys {keys} on the left side")
    raise_if_any(duplicate_keys(right, keys), f"duplicate keys {keys} on the right side")
    return null_safe_join(left, right, keys, how)


def merge_topics(frames: list[DataFrame | None], keys: list[str]) -> DataFrame:
    """Chain of full outer joins on ``keys`` (NULL matching NULL); unavailable inputs (None) are skipped."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no topic is available")
    return reduce(lambda a, b: null_safe_join(a, b, keys, "full"), present)
