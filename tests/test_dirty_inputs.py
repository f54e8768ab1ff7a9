"""Dirty variants of the fixture: each check must notice what it is meant to notice."""

from pyspark.sql import functions as F

from shopfloor.operators import profiling as P
from shopfloor.sources import records as SRC
from tests.fixtures import FIVE_ROWS, landed


def _records(spark, rows):
    return SRC.with_file_order(SRC.typed_records(landed(spark, rows)))


def _replace(row, **changes):
    names = ["Date", "Machine_ID", "Machine_Name", "Machine_Type", "Theoretical_Max_Output", "Shift",
             "Downtime_Reason", "Planned_Time_Min", "Run_Time_Min", "Downtime_Min", "Actual_Output_Units",
             "Good_Units", "Defective_Units"]
    values = dict(zip(names, row))
    values.update(changes)
    return tuple(values[n] for n in names)


def test_null_token_counts_as_null_and_passes_ranges(spark):
    rows = [_replace(FIVE_ROWS[0], Machine_Name="NA", Shift="N/A")] + FIVE_ROWS[1:]
    raw = landed(spark, rows)
    nulls = {r["column_name"]: r["null_count"] for r in P.profile_nulls(raw).collect()}
    assert nulls["Machine_Name"] == 1 and nulls["Shift"] == 1
    assert nulls["Month"] == 5 and nulls["ALL"] == 2 + 5 + 5 + 5


def test_range_bounds_are_inclusive(spark):
    rows = [_replace(r, Planned_Time_Min=p) for r, p in zip(FIVE_ROWS[:4], [399, 400, 500, 501])]
    v = {r["column_name"]: r["violations"] for r in P.profile_ranges(_records(spark, rows)).collect()}
    assert v["Planned_Time_Min"] == 2


def test_no_downtime_with_minutes_is_a_contradiction(spark):
    rows = [_replace(FIVE_ROWS[0], Downtime_Min=30)] + FIVE_ROWS[1:]
    r = P.profile_no_downtime(_records(spark, rows)).first()
    assert (r["no_downtime_rows"], r["contradicting_rows"]) == (1, 1)


def test_reordered_and_extra_columns_give_the_same_star(spark):
    raw = landed(spark, FIVE_ROWS)
    shuffled = raw.select(*reversed(raw.columns), F.lit("x").alias("Extra_1"), F.lit(1).alias("Extra_2"))
    a = SRC.typed_records(SRC.bind_by_name(raw, SRC.EXPORT_FIELDS + SRC.LANDING_FIELDS))
    b = SRC.typed_records(SRC.bind_by_name(shuffled, SRC.EXPORT_FIELDS + SRC.LANDING_FIELDS))
    assert sorted(a.collect()) == sorted(b.collect())


def test_copies_of_a_landed_line_count_once(spark):
    raw = landed(spark, FIVE_ROWS)
    doubled = raw.unionByName(raw)
    records = SRC.with_file_order(SRC.typed_records(doubled))
    assert records.count() == 5
    assert P.profile_shape(records).first()["row_count"] == 5
