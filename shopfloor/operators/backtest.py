"""Testing breakdown forecasts on the past.

Records before a cut-off day train the forecast; every later one is scored. The
forecast knows each shift's breakdown share and, for each machine, how much
more or less often it broke down than its shifts suggest. That ratio is drawn
towards 1 by as much as chance alone would explain the differences between
machines, so where machines do not differ the forecast falls back to the
shares of the shifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.records import RECORD_KEY
from shopfloor.runtime import DEFAULT_BROADCAST_ROWS, lookup_side, materialize, row_count_at_most
from shopfloor.schema import REASONS, UNPLANNED_CATEGORY

BREAKDOWN_REASONS = [name for _, name, category, _ in REASONS if category == UNPLANNED_CATEGORY]


def breakdown_shifts(winners: DataFrame) -> DataFrame:
    """The business key of each record and whether the shift had an unplanned breakdown."""
    return winners.select(*RECORD_KEY, F.col("Downtime_Reason").isin(BREAKDOWN_REASONS).alias("breakdown"))


def fit_breakdown_risk(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shares, machines): breakdown share of each shift, and each machine's factor on it."""
    hit = F.col("breakdown").cast("bigint")
    cells = training.groupBy("Machine_ID", "Shift").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("b"))
    shares = cells.groupBy("Shift").agg((F.sum("b") / F.sum("n")).alias("share"))
    expected = cells.join(F.broadcast(shares), "Shift")
    machines = expected.groupBy("Machine_ID").agg(
        F.sum("b").cast("double").alias("b"),
        F.sum(F.col("n") * F.col("share")).alias("e"),
        F.sum(F.col("n") * F.col("share") * (1 - F.col("share"))).alias("chance"),
    )
    # Variance of the true factors: what is left of the squared differences after chance.
    left = F.greatest(F.sum((F.col("b") - F.col("e")) ** 2 - F.col("chance")), F.lit(0.0))
    spread = machines.agg(F.coalesce(F.try_divide(left, F.sum(F.col("e") ** 2)), F.lit(0.0)).alias("spread"))
    factors = machines.crossJoin(F.broadcast(spread)).select(
        "Machine_ID", ((F.col("spread") * F.col("b") + 1) / (F.col("spread") * F.col("e") + 1)).alias("factor")
    )
    return shares, factors


def backtest_breakdowns(winners: DataFrame, cut_off: dt.date = dt.date(2024, 10, 1)) -> tuple[DataFrame, DataFrame]:
    """(scored, errors) of a forecast that was trained on the records before ``cut_off``.

    ``scored`` has the key, ``breakdown`` and ``risk_pct`` of every later record.
    A machine without training records gets its shift's share, a shift without
    any the overall share, and without training records every risk is 0.
    ``errors`` holds the mean squared error of the forecast and of the overall
    training share as a constant forecast.
    """
    # Read for the shares, the factors, the scores and the errors: the current versions are found once.
    shifts = materialize(breakdown_shifts(winners))
    training, later = shifts.where(F.col("record_date") < F.lit(cut_off)), shifts.where(F.col("record_date") >= F.lit(cut_off))
    shares, factors = fit_breakdown_risk(training)
    overall = training.agg(F.coalesce(F.avg(F.col("breakdown").cast("int")), F.lit(0.0)).alias("constant"))
    fits = row_count_at_most(factors, DEFAULT_BROADCAST_ROWS)
    scored = (
        later.join(F.broadcast(shares), "Shift", "left").join(lookup_side(factors, fits), "Machine_ID", "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("risk", F.least(F.coalesce("share", "constant") * F.coalesce("factor", F.lit(1.0)), F.lit(1.0)))
    )
    actual = F.col("breakdown").cast("int")
    errors = scored.agg(
        F.count(F.lit(1)).alias("scored_shifts"),
        F.avg((F.col("risk") - actual) ** 2).alias("forecast_error"),
        F.avg((F.col("constant") - actual) ** 2).alias("constant_error"),
    )
    return scored.select("Machine_ID", "record_date", "Shift", "breakdown", (F.lit(100.0) * F.col("risk")).alias("risk_pct")), errors
