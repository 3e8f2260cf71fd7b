"""statloom: Spark jobs that turn statistical releases into tidy, validated time series.

Typed open-data feeds and spreadsheet cross-tabs (decoded cell by cell into grids) are read
as DataFrames, reshaped with built-in Spark expressions, checked by quality gates and merged
into long-lived history tables without losing what the source no longer serves.

Sub-packages:

* ``sources``   - table, inbox, manifest and delimited-text readers; grid helpers.
* ``functions`` - column expressions for text, numbers and dates.
* ``operators`` - composable DataFrame operators: merges, gates, diffs, windows, reshapes.
* ``sinks``     - dated snapshots, guarded replaces and upserts.
* ``plans``     - the dataset jobs (prices, population, GDP, trade, property, mirror, beds).
* ``streaming`` - incremental ingestion on Structured Streaming.
"""

__version__ = "0.1.0"
