"""The routine run: the monthly price refreshes, producer prices, quarterly GDP and the mirror
change plan, in turn.  A failing job stops the run unless ``continue_on_error`` is set."""

from __future__ import annotations

import time
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from statloom.plans import gdp_quarterly, mirror, prices

ROUTINE: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("cpi_state_refresh", prices.cpi_state_refresh),
    ("cpi_national_refresh", prices.cpi_national_refresh),
    ("cpi_core_refresh", prices.cpi_core_refresh),
    ("ppi_refresh", prices.ppi_refresh),
    ("gdp_quarterly_levels", gdp_quarterly.gdp_quarterly_levels),
    ("mirror_change_plan", mirror.mirror_change_plan),
]
LOG_SCHEMA = StructType([
    StructField("step", LongType()), StructField("job", StringType()), StructField("status", StringType()),
    StructField("rows", LongType()), StructField("seconds", DoubleType()), StructField("error", StringType()),
])


class RoutineError(RuntimeError):
    """A routine job failed and the run was stopped."""


def run_routine(spark: SparkSession, data_dir: str, continue_on_error: bool = False,
                jobs: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] | None = None) -> DataFrame:
    """Run the jobs in order; returns the run log (one row per job: status, rows, seconds, error).

    Jobs after a failure are logged as ``skipped`` when the run stops; the run then raises.
    """
    log = []
    failed = None
    for i, (name, job) in enumerate(jobs or ROUTINE, start=1):
        if failed is not None and not continue_on_error:
            log.append((i, name, "skipped", None, None, None))
            continue
        t0 = time.perf_counter()
        try:
            n = job(spark, data_dir).count()
            log.append((i, name, "ok", n, round(time.perf_counter() - t0, 3), None))
        except Exception as exc:  # every job failure is logged, then handled by the run policy
            failed = failed or name
            log.append((i, name, "failed", None, round(time.perf_counter() - t0, 3),
                        "".join(traceback.format_exception_only(exc)).strip()))
    result = spark.createDataFrame(log, LOG_SCHEMA)
    if failed is not None and not continue_on_error:
        raise RoutineError(f"routine stopped at {failed}")
    return result


def routine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routine jobs in turn and return the run log."""
    return run_routine(spark, data_dir)
