"""Wide/long reshapes with explicit values, so Spark plans each as one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], values: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, one row per id row and value column; NULL values are kept."""
    return df.unpivot(ids, values, name, value)


def pivot_first(df: DataFrame, index: list[str], column: str, value: str, order: list[str]) -> DataFrame:
    """Long to wide: per cell the first non-NULL value (smallest, when copies disagree).

    Rows with a NULL pivot key and index rows whose values are all NULL are dropped.  The pivot
    values are explicit, so no extra job probes the distinct keys.
    """
    kept = df.filter(F.col(column).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(*index).pivot(column, order).agg(F.min(value))


def pivot_strict(df: DataFrame, index: list[str], column: str, value: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Long to wide, keeping rows whose values are all NULL; and the rows of repeated cells, of which there must be none.

    The caller checks the second table together with its other gates, before it uses the first.
    """
    from statloom.operators.gates import duplicate_keys

    return df.groupBy(*index).pivot(column, order).agg(F.max(value)), duplicate_keys(df, index + [column])


def melt_paired(df: DataFrame, ids: list[str], categories: list[str], suffixes: tuple[str, str] = ("bil", "pct"),
                names: tuple[str, str] = ("count", "percent"), category: str = "category") -> DataFrame:
    """Two-tier headers to long rows: each category has a ``<category>_<suffix>`` column pair.

    One output row per id row and category, with the pair's values side by side.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias(category), F.col(f"{c}_{suffixes[0]}").alias(names[0]),
                 F.col(f"{c}_{suffixes[1]}").alias(names[1]))
        for c in categories
    ])
    return df.select(*ids, F.inline(pairs))


def melt_by_pattern(df: DataFrame, ids: list[str], pattern: str = r"^(.+?)_(.*)_([0-9]{4})$",
                    blank_subs: tuple[str, ...] = ("", "total")) -> DataFrame:
    """Split ``name_sub_YYYY`` headers: ``name`` becomes columns, ``sub`` and year become keys.

    ``sub`` of ``total`` or empty is NULL.  Only observed (sub, year) combinations are output.
    """
    import re

    rx = re.compile(pattern)
    matched = [(c, rx.match(c)) for c in df.columns if c not in ids]
    matched = [(c, m.group(1), m.group(2), int(m.group(3))) for c, m in matched if m]
    measures = sorted({m[1] for m in matched})
    long = df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(name).alias("_measure"), F.lit(sub).alias("sub"), F.lit(year).alias("year"),
                 F.col(col).cast("double").alias("_v"))
        for col, name, sub, year in matched
    ])))
    long = long.withColumn("sub", F.when(~F.lower("sub").isin(*blank_subs), F.col("sub")))
    return long.groupBy(*ids, "sub", "year").pivot("_measure", measures).agg(F.first("_v", ignorenulls=True))
