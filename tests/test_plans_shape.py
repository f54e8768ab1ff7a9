"""Physical plans: dimensions broadcast, scans pruned, no Python in the reporting path."""

from shopfloor import datasets as J
from tests.conftest import tables_dir


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_reporting_plan_broadcasts_dimensions_and_stays_in_the_jvm(spark, capsys):
    plan = _plan(J.machine_vs_plant(spark, tables_dir("sf0.01")), capsys)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in plan


def test_fact_scan_reads_only_needed_columns(spark, capsys):
    plan = _plan(J.downtime_kpis(spark, tables_dir("sf0.01")), capsys)
    fact_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "FACT_SK" in line][0]
    assert "GOOD_UNITS" not in fact_schema and "DEFECTIVE_UNITS" not in fact_schema


def test_slicer_filter_reaches_the_dimension_scan(spark, capsys):
    plan = _plan(J.machine_components(spark, tables_dir("sf0.01"), machines=["M000001", "M000002"]), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "MACHINE_ID" in line]
    assert pushed and "In(MACHINE_ID" in pushed[0]
