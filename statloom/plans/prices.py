"""Price-index feeds (state, headline and core CPI; PPI) and their live history tables.

The live tables are text, as read from the published CSVs.  A refresh appends only months
the live table lacks, so history the feed no longer serves is never lost and a rerun is a
no-op.  Also here: the latest index per series, a duplicate-key gate, a shrink guard for full
replaces, a lossless text round trip, dated snapshots and before/after diffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from statloom.functions.dates import day_first_or_iso
from statloom.functions.numbers import decimal_text, integral_text, loose_number
from statloom.functions.text import strip
from statloom.operators import diffs
from statloom.operators.gates import duplicate_keys
from statloom.operators.joins import null_safe_join
from statloom.operators.merges import live_date_is_iso, new_period_rows
from statloom.session import scratch_dir, stored
from statloom.sinks.replace import append_rows, read_published, replace_groups, replace_table, shrink_check
from statloom.sinks.snapshots import read_snapshot, write_snapshot
from statloom.sources.delimited import read_text_table, write_text_table
from statloom.sources.tables import read_table, spread_rows

LIVE_COLUMNS = ["line", "date", "state", "division", "series", "index", "index_sa"]
LIVE_SCHEMA = StructType([
    StructField("line", LongType()),
    *[StructField(c, StringType()) for c in LIVE_COLUMNS[1:]],
])
FEED_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("state", StringType()),
    StructField("division", StringType()),
    StructField("series", StringType()),
    StructField("date", DateType()),
    StructField("index", DoubleType()),
    StructField("index_sa", DoubleType()),
])
SERIES_KEY = ["dataset", "state", "division", "series"]

# What each refresh keeps of the feed: dataset, series filter, first date, columns carried.
REFRESH_SPECS = {
    "cpi_state": dict(series=None, start=None, carry=("state", "division")),
    "cpi_headline": dict(series="abs", start="2010-01-01", carry=("division",)),
    "cpi_core": dict(series=None, start="2018-01-01", carry=("division",)),
    "ppi": dict(series="abs", start=None, carry=()),
}


# ---------------------------------------------------------------------------- building blocks

def live_rows(history: DataFrame, dataset: str) -> DataFrame:
    """The live text table of one dataset."""
    return history.filter(F.col("dataset") == dataset).select(*LIVE_COLUMNS)


def feed_rows(feed: DataFrame, dataset: str) -> DataFrame:
    """Feed rows of one dataset after its series and date filters, projected to (date, carried, index)."""
    spec = REFRESH_SPECS[dataset]
    df = feed.filter(F.col("dataset") == dataset)
    if spec["series"]:
        df = df.filter(F.col("series") == spec["series"])
    if spec["start"]:
        df = df.filter(F.col("date") >= F.to_date(F.lit(spec["start"])))
    return df.select("date", *spec["carry"], "index")


def as_live_text(new: DataFrame, iso: Column) -> DataFrame:
    """Feed rows printed like live rows: no line, dates in the live style, numbers as decimal text."""
    def text_or_null(c: str) -> Column:
        return (F.col(c) if c in new.columns else F.lit(None)).cast("string").alias(c)

    return new.select(
        F.lit(None).cast("bigint").alias("line"),
        F.when(iso, F.date_format("date", "yyyy-MM-dd")).otherwise(F.date_format("date", "dd/MM/yyyy")).alias("date"),
        text_or_null("state"),
        text_or_null("division"),
        text_or_null("series"),
        decimal_text(F.col("index")).alias("index"),
        (decimal_text(F.col("index_sa")) if "index_sa" in new.columns else F.lit(None).cast("string")).alias("index_sa"),
    )


def delta_rows(live: DataFrame, new: DataFrame) -> DataFrame:
    """Feed rows of months the live table lacks, printed in the live table's style."""
    return as_live_text(new_period_rows(live, new, F.col("date")), live_date_is_iso(live))


def append_new_periods(live: DataFrame, new: DataFrame) -> DataFrame:
    """The live table plus the delta: what the live table reads after a refresh."""
    return live.unionByName(delta_rows(live, new))


# ---------------------------------------------------------------------------- live-table sink

def append_to_live(spark: SparkSession, live_path: str, new: DataFrame) -> int:
    """Append only unseen months of ``new`` to the live table; returns the number of rows.

    Months load whole or not at all, and a second call with the same input appends nothing.
    """
    return append_rows(delta_rows(read_published(spark, live_path, LIVE_SCHEMA), new), live_path)


def refresh_dataset(spark: SparkSession, data_dir: str, dataset: str,
                    run_date: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Refresh one price dataset: dated snapshot of the projected feed, then append unseen months.

    An absent live table is seeded from ``price_history``; the result is the live table read back.
    """
    run_date = run_date or dt.date.today()
    root = scratch_dir(spark, f"refresh-{dataset}")
    feed = read_table(spark, data_dir, "price_feed")
    new = feed_rows(feed, dataset)
    write_snapshot(new, f"{root}/snapshots", run_date, "parquet")
    live_path = target or f"{root}/live"
    if read_published(spark, live_path) is None:
        replace_table(live_rows(read_table(spark, data_dir, "price_history"), dataset), live_path)
    append_to_live(spark, live_path, new)
    return read_published(spark, live_path, LIVE_SCHEMA)


def cpi_state_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append unseen months of the state CPI feed to its live history."""
    return refresh_dataset(spark, data_dir, "cpi_state", target=target)


def cpi_national_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append unseen months of the headline CPI (absolute series, from 2010) to its live history."""
    return refresh_dataset(spark, data_dir, "cpi_headline", target=target)


def cpi_core_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append unseen months of the core CPI (from 2018) to its live history."""
    return refresh_dataset(spark, data_dir, "cpi_core", target=target)


def ppi_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append unseen months of the producer price index (absolute series) to its live history."""
    return refresh_dataset(spark, data_dir, "ppi", target=target)


def refresh_sql(dataset: str) -> str:
    """DuckDB statement of a refresh's result, over views ``price_feed`` and ``price_history``."""
    spec = REFRESH_SPECS[dataset]
    where = [f"dataset = '{dataset}'"]
    if spec["series"]:
        where.append(f"series = '{spec['series']}'")
    if spec["start"]:
        where.append(f"date >= DATE '{spec['start']}'")
    state = "state" if "state" in spec["carry"] else "NULL"
    division = "division" if "division" in spec["carry"] else "NULL"
    return f"""
WITH live AS (
  SELECT line, date, state, division, series, "index", index_sa FROM price_history WHERE dataset = '{dataset}'
), months AS (
  SELECT DISTINCT date_trunc('month', coalesce(try_strptime(trim(date), '%d/%m/%Y'), try_strptime(trim(date), '%Y-%m-%d')))::DATE AS m
  FROM live
), style AS (
  SELECT coalesce((SELECT regexp_full_match(trim(date), '\\d{{4}}-\\d{{2}}-\\d{{2}}') FROM live ORDER BY line LIMIT 1), true) AS iso
), new AS (
  SELECT * FROM price_feed WHERE {' AND '.join(where)}
)
SELECT * FROM live
UNION ALL
SELECT NULL::BIGINT, CASE WHEN (SELECT iso FROM style) THEN strftime(date, '%Y-%m-%d') ELSE strftime(date, '%d/%m/%Y') END,
       CAST({state} AS VARCHAR), CAST({division} AS VARCHAR), NULL::VARCHAR, CAST("index" AS VARCHAR), NULL::VARCHAR
FROM new
WHERE date_trunc('month', date)::DATE NOT IN (SELECT m FROM months WHERE m IS NOT NULL)
"""


CPI_STATE_REFRESH_SQL = refresh_sql("cpi_state")
CPI_NATIONAL_REFRESH_SQL = refresh_sql("cpi_headline")
CPI_CORE_REFRESH_SQL = refresh_sql("cpi_core")
PPI_REFRESH_SQL = refresh_sql("ppi")


# ---------------------------------------------------------------------------- latest index

def latest_index(feed: DataFrame) -> DataFrame:
    """Per series (NULL keys equal): the latest date with a non-NULL index, its value, and months covered."""
    return (
        feed.filter(F.col("index").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("date").alias("date"),
            F.max_by("index", "date").alias("index"),
            F.count_distinct("date").alias("n_months"),
        )
    )


def cpi_latest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest available index value per price series, for headline figures."""
    return latest_index(read_table(spark, data_dir, "price_feed"))


CPI_LATEST_INDEX_SQL = """
SELECT dataset, state, division, series, max(date) AS date, arg_max("index", date) AS "index",
       count(DISTINCT date) AS n_months
FROM price_feed WHERE "index" IS NOT NULL
GROUP BY dataset, state, division, series
"""


# ---------------------------------------------------------------------------- duplicate keys gate

def price_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row whose series key and date occur on two or more rows (empty means the gate passes)."""
    feed = spread_rows(read_table(spark, data_dir, "price_feed"))
    return duplicate_keys(feed, SERIES_KEY + ["date"])


PRICE_DUPLICATE_KEYS_SQL = """
SELECT f.*, k.n FROM price_feed f JOIN (
  SELECT dataset, state, division, series, date, count(*) AS n FROM price_feed
  GROUP BY ALL HAVING count(*) > 1
) k ON f.dataset IS NOT DISTINCT FROM k.dataset AND f.state IS NOT DISTINCT FROM k.state
   AND f.division IS NOT DISTINCT FROM k.division AND f.series IS NOT DISTINCT FROM k.series
   AND f.date IS NOT DISTINCT FROM k.date
"""


# ---------------------------------------------------------------------------- guarded replace

def guarded_replace_check(spark: SparkSession, data_dir: str, max_shrink: float = 0.1) -> DataFrame:
    """Shrink guard per dataset before replacing each live price table with its new feed.

    The live tables form one table.  Accepted datasets take their new rows; refused ones keep their old.
    Returns the decision per dataset.
    """
    history = read_table(spark, data_dir, "price_history")
    feed = read_table(spark, data_dir, "price_feed")
    check = shrink_check(history, feed, ["dataset"], max_shrink).persist()
    root = scratch_dir(spark, "guarded-replace")
    target = f"{root}/live"
    replace_table(history.select("dataset", *LIVE_COLUMNS), target)
    new_live = feed.select(
        "dataset",
        F.lit(None).cast("bigint").alias("line"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "state", "division", "series",
        decimal_text(F.col("index")).alias("index"),
        decimal_text(F.col("index_sa")).alias("index_sa"),
    )
    replace_groups(new_live, target, ["dataset"], accept=check)
    return check.select("dataset", "old_rows", "new_rows", "accepted")


GUARDED_REPLACE_CHECK_SQL = """
WITH o AS (SELECT dataset, count(*) AS old_rows FROM price_history GROUP BY dataset),
     n AS (SELECT dataset, count(*) AS new_rows FROM price_feed GROUP BY dataset)
SELECT coalesce(o.dataset, n.dataset) AS dataset, coalesce(old_rows, 0) AS old_rows, coalesce(new_rows, 0) AS new_rows,
       coalesce(new_rows, 0) >= coalesce(old_rows, 0) * 0.9 AS accepted
FROM o FULL JOIN n ON o.dataset = n.dataset
"""


# ---------------------------------------------------------------------------- lossless round trip

def lossless_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live history as delimited text and read it back; every cell is unchanged."""
    history = read_table(spark, data_dir, "price_history").select(*LIVE_COLUMNS)
    path = f"{scratch_dir(spark, 'text-roundtrip')}/history_csv"
    write_text_table(history, path)
    return read_text_table(spark, path, LIVE_SCHEMA)


LOSSLESS_TEXT_ROUNDTRIP_SQL = """
SELECT line, date, state, division, series, "index", index_sa FROM price_history
"""


# ---------------------------------------------------------------------------- dated snapshot

def dated_snapshot_write(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 12, 1),
                         fmt: str = "csv") -> DataFrame:
    """Write the price feed as the snapshot of ``run_date`` and read that folder back."""
    feed = read_table(spark, data_dir, "price_feed").select(*FEED_SCHEMA.names)
    base = f"{scratch_dir(spark, 'snapshots')}/price_feed"
    write_snapshot(feed, base, run_date, fmt)
    return read_snapshot(spark, base, run_date, FEED_SCHEMA, fmt)


DATED_SNAPSHOT_WRITE_SQL = """
SELECT dataset, state, division, series, date, "index", index_sa, DATE '2026-12-01' AS run_date FROM price_feed
"""


# ---------------------------------------------------------------------------- diffs

DIFF_KEY = ["state", "division", "date"]


def normalised_key(c: Column) -> Column:
    return integral_text(strip(c))


def diff_before(history: DataFrame, dataset: str = "cpi_state") -> DataFrame:
    """Live rows keyed for a diff: trimmed text keys, ISO date text ('' when unreadable)."""
    return history.filter(F.col("dataset") == dataset).select(
        normalised_key(F.col("state")).alias("state"),
        normalised_key(F.col("division")).alias("division"),
        F.coalesce(F.date_format(day_first_or_iso(F.col("date")), "yyyy-MM-dd"), F.lit("")).alias("date"),
        loose_number(F.col("index")).alias("index"),
        "line",
    )


def diff_after(feed: DataFrame, dataset: str = "cpi_state") -> DataFrame:
    """New feed rows keyed like :func:`diff_before`."""
    return feed.filter(F.col("dataset") == dataset).select(
        normalised_key(F.col("state")).alias("state"),
        normalised_key(F.col("division")).alias("division"),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")).alias("date"),
        F.col("index"),
    )


def _diff_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (diff_before(read_table(spark, data_dir, "price_history")),
            diff_after(read_table(spark, data_dir, "price_feed")))


def cpi_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: state CPI keys removed, added, de-duplicated or newly duplicated by the new feed."""
    before, after = _diff_inputs(spark, data_dir)
    return diffs.row_changes(before, after, DIFF_KEY, "date")


def cpi_diff_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed index values between the live state CPI and the new feed, per key."""
    before, after = _diff_inputs(spark, data_dir)
    return diffs.value_changes(before, after, DIFF_KEY, ["index"], before_order="line")


def cpi_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summary of how the new state CPI feed differs from the live history."""
    before, after = _diff_inputs(spark, data_dir)
    return diffs.summary(before, after, DIFF_KEY, ["index"], before_order="line")


_DIFF_SIDES_SQL = """
WITH b AS (
  SELECT regexp_replace(trim(state), '^([+-]?[0-9]+)\\.0+$', '\\1') AS state,
         regexp_replace(trim(division), '^([+-]?[0-9]+)\\.0+$', '\\1') AS division,
         coalesce(strftime(coalesce(try_strptime(trim(date), '%d/%m/%Y'), try_strptime(trim(date), '%Y-%m-%d')), '%Y-%m-%d'), '') AS date,
         CASE WHEN regexp_full_match(trim("index"), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim("index") AS DOUBLE) END AS v, line
  FROM price_history WHERE dataset = 'cpi_state'
), a AS (
  SELECT regexp_replace(trim(state), '^([+-]?[0-9]+)\\.0+$', '\\1') AS state,
         regexp_replace(trim(division), '^([+-]?[0-9]+)\\.0+$', '\\1') AS division,
         coalesce(strftime(date, '%Y-%m-%d'), '') AS date, "index" AS v
  FROM price_feed WHERE dataset = 'cpi_state'
), kb AS (SELECT state, division, date, count(*) AS nb FROM b GROUP BY ALL),
   ka AS (SELECT state, division, date, count(*) AS na FROM a GROUP BY ALL),
   kc AS (
  SELECT coalesce(kb.state, ka.state) AS state, coalesce(kb.division, ka.division) AS division,
         coalesce(kb.date, ka.date) AS date, nb, na
  FROM kb FULL JOIN ka ON kb.state IS NOT DISTINCT FROM ka.state
   AND kb.division IS NOT DISTINCT FROM ka.division AND kb.date IS NOT DISTINCT FROM ka.date
), fb AS (SELECT state, division, date, arg_min(v, line) AS old FROM b GROUP BY ALL),
   fa AS (SELECT state, division, date, min(v) AS new FROM a GROUP BY ALL),
   vc AS (
  SELECT fb.state, fb.division, fb.date, 'index' AS "column", old, new FROM fb JOIN fa
    ON fb.state IS NOT DISTINCT FROM fa.state AND fb.division IS NOT DISTINCT FROM fa.division
   AND fb.date IS NOT DISTINCT FROM fa.date
  WHERE NOT coalesce((old IS NULL AND new IS NULL) OR abs(old - new) <= 1e-6 + 1e-9 * abs(new), false)
)
"""

CPI_DIFF_ROWS_SQL = _DIFF_SIDES_SQL + """
SELECT date,
  sum(CASE WHEN na IS NULL THEN nb ELSE 0 END)::BIGINT AS removed,
  sum(CASE WHEN nb IS NULL THEN na ELSE 0 END)::BIGINT AS added,
  sum(CASE WHEN na IS NOT NULL AND nb IS NOT NULL THEN greatest(nb - na, 0) ELSE 0 END)::BIGINT AS dupes_removed,
  sum(CASE WHEN na IS NOT NULL AND nb IS NOT NULL THEN greatest(na - nb, 0) ELSE 0 END)::BIGINT AS dupes_added
FROM kc GROUP BY date
HAVING removed + added + dupes_removed + dupes_added > 0
"""

CPI_DIFF_VALUES_SQL = _DIFF_SIDES_SQL + "SELECT * FROM vc"

CPI_DIFF_SUMMARY_SQL = _DIFF_SIDES_SQL + """
SELECT coalesce(sum(nb), 0)::BIGINT AS live, coalesce(sum(na), 0)::BIGINT AS new,
  coalesce(sum(CASE WHEN na IS NULL THEN nb END), 0)::BIGINT AS removed,
  coalesce(sum(CASE WHEN nb IS NULL THEN na END), 0)::BIGINT AS added,
  coalesce(sum(CASE WHEN na IS NOT NULL AND nb IS NOT NULL THEN greatest(nb - na, 0) END), 0)::BIGINT AS dupes_removed,
  (SELECT count(*) FROM vc)::BIGINT AS values_changed
FROM kc
"""


# ---------------------------------------------------------------------------- repair and inflation

def _series_key(df: DataFrame) -> DataFrame:
    """SERIES_KEY as it reads in both the live text and the feed: trimmed, blanks NULL, divisions with two digits."""
    def clean(c: str) -> Column:
        s = strip(F.col(c))
        return F.when(~s.isin("", "NA", "null"), s)

    columns = {c: clean(c) for c in SERIES_KEY}
    columns["division"] = F.when(columns["division"].rlike("^[0-9]$"), F.concat(F.lit("0"), columns["division"])).otherwise(columns["division"])
    return df.withColumns(columns)


def repaired_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The live history with damaged months rebuilt from the feed: SERIES_KEY, month, index, index_sa, source.

    A dataset's month is damaged if the feed has an index where the live table has no number.  Then every series of
    that month takes its figures from the feed where it has an index.  Months and series that the live table never held
    aren't added: that is the refresh's work.  Live rows without a readable date are left out.
    """
    keys = [*SERIES_KEY, "month"]
    live = _series_key(history).withColumn("month", day_first_or_iso(F.col("date"))).where("month is not null")
    live = stored(live.groupBy(*keys).agg(F.max(loose_number(F.col("index"))).alias("index"), F.max(loose_number(F.col("index_sa"))).alias("index_sa")), "live-cells")
    new = _series_key(feed).withColumn("month", F.col("date")).where("index is not null").groupBy(*keys).agg(F.max("index").alias("new"), F.max("index_sa").alias("new_sa"))
    new = null_safe_join(new, live.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    new = new.join(live.select("dataset", "month").distinct(), ["dataset", "month"], "left_semi")
    both = stored(null_safe_join(live.withColumn("held", F.lit(True)), new, keys, "full"), "live-and-feed")
    damaged = both.where("new is not null and index is null").select("dataset", "month").distinct().withColumn("damaged", F.lit(True))
    both = both.join(damaged, ["dataset", "month"], "left").withColumn("_feed", F.expr("coalesce(damaged, false) and new is not null")).where("held or _feed")
    return both.select(*keys, F.expr("if(_feed, new, index)").alias("index"), F.expr("if(_feed, new_sa, index_sa)").alias("index_sa"), F.expr("if(_feed, 'feed', 'live')").alias("source"))


def price_history_repair(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild damaged months of the live price history from the feed and replace the table.

    Beside the table, ``<target>-rebuilt`` lists every rebuilt dataset and month, and ``<target>-undated`` keeps the live
    rows without a readable date.
    """
    target = target or f"{scratch_dir(spark, 'price-repair')}/published"
    history = read_table(spark, data_dir, "price_history")
    out = replace_table(repaired_history(history, read_table(spark, data_dir, "price_feed")), target)
    replace_table(out.where("source = 'feed'").groupBy("dataset", "month").agg(F.count("*").alias("series")), f"{target}-rebuilt")
    replace_table(history.where(day_first_or_iso(F.col("date")).isNull()), f"{target}-undated")
    return out


def inflation(feed: DataFrame) -> DataFrame:
    """(state, division, month, index, inflation, national_inflation) of every state cell, in percent over twelve months.

    The earlier index is that of the same month a year before; if it is missing, so is the rate.
    """
    def rates(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        cells = rows.groupBy(*keys, F.col("date").alias("month")).agg(F.max("index").alias("index"))
        earlier = cells.select(*keys, F.add_months("month", 12).alias("month"), F.nullif("index", F.lit(0.0)).alias("_before"))
        return cells.join(earlier, [*keys, "month"], "left").withColumn(name, 100 * (F.col("index") / F.col("_before") - 1)).drop("_before")

    states = rates(feed.where("dataset = 'cpi_state' and state is not null and division is not null"), ["state", "division"], "inflation")
    nation = rates(feed.where("dataset = 'cpi_headline' and series = 'abs'"), ["division"], "national_inflation").drop("index")
    return states.join(nation, ["division", "month"], "left").select("state", "division", "month", "index", "inflation", "national_inflation")


def inflation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual inflation per state and spending division, beside the national rate."""
    return inflation(read_table(spark, data_dir, "price_feed"))
