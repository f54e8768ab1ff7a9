"""Approximate jobs against exact brute force, and the breakdown forecast on held-out shifts."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from shopfloor import datasets as J
from shopfloor.operators.forecast import breakdown_risk
from shopfloor.sources import records as SRC
from shopfloor.sources.star import table_path
from tests.conftest import tables_dir


def test_quantile_estimates_within_one_percent_rank(spark):
    tables = tables_dir("sf0.01")
    est = {r["MACHINE_TYPE"]: r for r in J.approx_downtime_quantiles(spark, tables).collect()}
    from shopfloor.operators.wide import wide_rows
    from shopfloor.sources.star import read_star

    stops = wide_rows(read_star(spark, tables)).where(F.col("DOWNTIME_MIN") > 0)
    for row in stops.groupBy("MACHINE_TYPE").agg(F.sort_array(F.collect_list("DOWNTIME_MIN")).alias("v")).collect():
        values, n = row["v"], len(row["v"])
        e = est[row["MACHINE_TYPE"]]
        assert e["stops"] == n
        for q, got in ((0.5, e["p50_min"]), (0.9, e["p90_min"])):
            lo = sum(1 for x in values if x < got)
            hi = sum(1 for x in values if x <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_cardinality_estimates_within_five_percent(spark):
    tables = tables_dir("odd")
    est = {r["column_name"]: r["estimated_distinct"] for r in J.approx_profile_cardinality(spark, tables).collect()}
    raw = SRC.null_tokens_to_null(SRC.read_landed(spark, table_path(tables, "shift_records")))
    for c, e in est.items():
        exact = raw.select(F.count_distinct(c)).first()[0]
        assert abs(e - exact) <= 0.05 * exact


def test_forecast_beats_the_plant_rate_on_held_out_shifts(spark):
    # Made-up history: machine i breaks down with probability 0.02 + 0.08 * i on every shift.
    rng = random.Random(7)
    rows = []
    start = dt.date(2024, 1, 1)
    for m in range(8):
        for d in range(200):
            for shift in ("Morning", "Night"):
                rows.append((start + dt.timedelta(days=d), f"M{m}", shift, "Welding",
                             rng.random() < 0.02 + 0.08 * m))
    history = spark.createDataFrame(rows, "record_date date, Machine_ID string, Shift string, "
                                          "Machine_Type string, breakdown boolean")
    cutoff = start + dt.timedelta(days=150)
    train = history.where(F.col("record_date") < F.lit(cutoff))
    test = history.where(F.col("record_date") >= F.lit(cutoff))
    risk = {(r["Machine_ID"], r["Shift"]): r["risk_pct"] / 100 for r in breakdown_risk(train).collect()}
    base = train.agg(F.avg(F.col("breakdown").cast("double"))).first()[0]
    outcomes = [(r["Machine_ID"], r["Shift"], float(r["breakdown"])) for r in test.collect()]
    brier = sum((risk[(m, s)] - y) ** 2 for m, s, y in outcomes) / len(outcomes)
    brier_base = sum((base - y) ** 2 for _, _, y in outcomes) / len(outcomes)
    assert brier < brier_base * 0.95
    ranked = sorted({m for m, _ in risk}, key=lambda m: risk[(m, "Morning")])
    assert ranked[0] in ("M0", "M1") and ranked[-1] in ("M6", "M7")
    assert all(0 <= v <= 1 and not math.isnan(v) for v in risk.values())


def test_risks_stay_finite_for_short_half_lives_and_far_dates(spark):
    rows = [("A", "Morning", "2024-01-05", "Welding", True), ("A", "Morning", "2924-01-05", "Welding", False),
            ("B", "Morning", "2024-01-06", "Welding", False)]
    history = spark.createDataFrame(rows, "Machine_ID string, Shift string, d string, Machine_Type string, breakdown boolean")
    history = history.withColumn("record_date", F.to_date("d"))
    risks = [r["risk_pct"] for r in breakdown_risk(history, half_life_days=7.0).collect()]
    assert len(risks) == 2 and all(0 <= r <= 100 for r in risks)
