"""Reports over made-up editions, releases and populations, with values worked out by hand."""

import datetime as dt

import pytest

from statloom.plans import  routine

SHEET = "file string, sheet string, sheet_no int, row int, cells array<string>"


def _edition(file, level, per_head):
    """A sheet with the GDP block above the per-capita block; each has rows of year cells and figures."""
    rows = [["JADUAL 43"], [None, *level[0]], *[[s, *v] for s, *v in level[1:]], ["Nota"], ["GDP per capita"], [None, *per_head[0]], *[[s, *v] for s, *v in per_head[1:]]]
    return [(file, "A22-A23", 1, i, cells) for i, cells in enumerate(rows)]


@pytest.fixture(scope="module")
def editions(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("editions")
    years = ["2003", "2020", "2021e"]
    old = _edition("old.xlsx", [years, ["Johor", "10", "20", "30"], ["Kedah", "5", "6", "7"], [None, "100", "200", "300"]],
                   [years, ["Johor", "2", "4", "5"], ["Kedah", "1", "3", "0"], [None, "4", "5", "6"]])
    later = ["2020", "2021", "2022p"]
    new = _edition("new.xlsx", [later, ["Johor", "24", "36", "48"], [None, "240", "360", "NaN"]], [later, ["Johor", "6", "1d", "8"], [None, "8", "9", "10"]])
    spark.createDataFrame([*old, *new, ("stub.xlsx", "Nota", 0, 0, ["nothing"])], SHEET).write.parquet(str(folder / "edition_grid.parquet"))
    return str(folder)


def _release(file, count, bands=("RM1 - RM2",), quarters=("Q2 2021", "Q3 2021")):
    head = [None, "Price Range", "Quarter", "Residential", "Commercial", "Industrial", "Agriculture", "Development", "Others", "Total"]
    out = []
    for no, (sheet, value) in enumerate((("6.1 Count", count), ("6.3 Value", "2"))):
        rows = [head]
        for band in bands:
            rows += [[None, band if i == 0 else None, q, *[value] * 7] for i, q in enumerate(quarters)]
        out += [(file, sheet, no, i, cells) for i, cells in enumerate([*rows, [None, "Total"]])]
    return out


def test_a_failing_job_stops_the_routine_unless_told_otherwise(spark):
    def bad(spark, data_dir):
        raise ValueError("x" * 900)

    jobs = [("a", lambda spark, data_dir: spark.range(3)), ("b", bad), ("c", lambda spark, data_dir: spark.range(4))]
    with pytest.raises(routine.RoutineError, match="b"):
        routine.run_routine(spark, "", jobs=jobs)
    log = [tuple(r) for r in routine.run_routine(spark, "", continue_on_error=True, jobs=jobs).collect()]
    assert [(x[1], x[2], x[3]) for x in log] == [("a", "ok", 3), ("b", "failed", None), ("c", "ok", 4)] and len(log[1][5]) > 900
