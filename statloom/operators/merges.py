"""History-preserving merges: append unseen periods, upsert by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.dates import day_first_or_iso, is_iso_text
from statloom.operators.joins import null_safe_join


def live_months(live: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct months of a live text table; unreadable dates give no month."""
    return (
        live.select(F.trunc(day_first_or_iso(F.col(date_col)), "month").alias("_month"))
        .filter(F.col("_month").isNotNull())
        .distinct()
    )


def new_period_rows(live: DataFrame, new: DataFrame, new_date: Column) -> DataFrame:
    """Rows of ``new`` whose month is absent from ``live``, whatever their other keys.

    The set of live months is bounded by the calendar (twelve per year), so it is broadcast.
    """
    months = F.broadcast(live_months(live))
    return (
        new.withColumn("_month", F.trunc(new_date, "month"))
        .join(months, "_month", "left_anti")
        .drop("_month")
    )


def live_date_is_iso(live: DataFrame, date_col: str = "date", order_col: str = "line") -> Column:
    """Scalar: does the live row with the smallest ``order_col`` print its date as ISO?

    An empty live table counts as ISO.
    """
    first = live.agg(F.min_by(is_iso_text(F.col(date_col)), F.col(order_col)).alias("iso")).scalar()
    return F.coalesce(first, F.lit(True))


def upsert_by_key(current: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``current`` whose key (compared as text) is in ``new``; keep the rest; add new keys.

    ``new`` is not deduplicated.  Columns of ``new`` missing from ``current`` are added as NULL.
    """
    tk = [f"_k{i}" for i in range(len(keys))]
    incoming = new.select(*[F.col(k).cast("string").alias(t) for k, t in zip(keys, tk)]).distinct()
    cur = current.select("*", *[F.col(k).cast("string").alias(t) for k, t in zip(keys, tk)])
    kept = null_safe_join(cur, incoming, tk, "left_anti").drop(*tk)
    return kept.unionByName(new, allowMissingColumns=True)
