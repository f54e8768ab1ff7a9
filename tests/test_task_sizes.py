"""No task has to hold more rows as the data grows: more rows are dealt over more tasks."""

import datetime as dt
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from shopfloor import datasets as J
from shopfloor import runtime
from shopfloor.operators import forecast as FC
from shopfloor.operators import profiling as P
from shopfloor.sources import records as SRC
from shopfloor.sources.star import read_star
from tests.conftest import tables_dir
from tests.fixtures import FIVE_ROWS, landed


@pytest.fixture
def raw(spark, monkeypatch):
    """Twenty landed lines, one for each task."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1)
    files = [landed(spark, FIVE_ROWS, source=f"landing/PL01/2024-W0{i}.csv", received=dt.datetime(2024, 1, i)) for i in range(1, 5)]
    return reduce(lambda a, b: a.unionByName(b), files)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _deals(df, key: str) -> list[int]:
    """Numbers of tasks that the plan deals rows over by columns that begin with ``key``."""
    return [int(n) for n in re.findall(rf"hashpartitioning\({key}#[^\n]*?, (\d+)\), REPARTITION_BY_NUM", _plan(df))]


def test_file_order_is_numbered_by_more_tasks(raw):
    numbered = SRC.with_file_order(SRC.typed_records(raw, distinct=False))
    assert numbered.rdd.getNumPartitions() == 20


def test_null_counts(raw):
    assert 20 in _deals(P.profile_nulls(raw), "Source_File")


def test_duplicate_count(raw):
    assert _deals(P.profile_duplicates(SRC.typed_records(raw)), "Date") == [20]


def test_profile_report_counts_duplicates_apart(raw):
    report = P.profile_report(raw, SRC.typed_records(raw).withColumn("file_order", F.lit(1)))
    assert 20 in _deals(report, "Date")


@pytest.mark.parametrize("check", [P.profile_shape, P.profile_ranges])
def test_checks_on_distinct_lines(raw, check):
    assert _deals(check(SRC.typed_records(raw)), "Source_File") == [20]


def test_files_are_dealt_without_gathering_their_rows(spark, monkeypatch):
    """A task that deals its rows over more than 200 partitions holds all of them in memory first."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(runtime, "MOST_ROWS_PER_TASK", 100)
    assert [runtime.tasks_for(spark.range(n)) for n in (1_000, 2_010, 20_000, 30_000)] == [100, 200, 200, 300]


def test_ranges_are_checked_without_gathering_rows(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1)
    lines = landed(spark, FIVE_ROWS).drop("Row_In_File").crossJoin(spark.range(60).withColumnRenamed("id", "Row_In_File"))
    assert _deals(P.profile_ranges(SRC.typed_records(lines)), "Source_File") == [200]


def test_only_lines_out_of_range_are_told_from_their_copies(spark, scratch_dir):
    lines = landed(spark, FIVE_ROWS).withColumn("Good_Units", F.when(F.col("Row_In_File") == 2, 501).otherwise(F.lit(500)))
    lines.union(lines).write.parquet(f"{scratch_dir}/shift_records.parquet")
    report = J.profile_ranges(spark, scratch_dir)
    assert {r.column_name: r.violations for r in report.collect()}["Good_Units"] == 1
    below = _plan(report).split("REPARTITION_BY_NUM")[-1]
    assert "(Good_Units#" in below and "> 500)" in below


def test_forecast_history_is_dealt_by_machine(spark, raw):
    star = read_star(spark, tables_dir("sf0.001"))
    assert _deals(FC.production_history(star, SRC.typed_records(raw, distinct=False)), "Machine_ID")
