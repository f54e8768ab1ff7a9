"""OEE measures as aggregate Column expressions.

Every measure is a ratio of sums, computed at query time: ratios do not add,
sums do. A job first aggregates the additive sums of ``oee_sums`` over its
groups, then projects the ratios from them. Sums are bigint, factors are
widened before multiplying, a zero or null denominator gives null and nothing
is capped or rounded.

The decomposition is the standard one:

* availability = run time / planned time
* performance  = actual output / output the run time allowed, i.e.
  sum(actual * planned) / sum(theoretical max per shift * run)
* quality      = good units / actual output
* OEE          = availability * performance * quality, and 0 when time was
  planned but nothing was made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schema import PLANNED_CATEGORY, UNPLANNED_CATEGORY


@dataclass(frozen=True)
class MeasureColumns:
    """Names of the input columns the measures read."""

    planned: str
    run: str
    downtime: str
    actual: str
    good: str
    defective: str
    max_output: str
    category: str | None = None


# Columns of the star joined to its dimensions.
STAR = MeasureColumns(
    planned="PLANNED_TIME_MIN", run="RUN_TIME_MIN", downtime="DOWNTIME_MIN",
    actual="ACTUAL_OUTPUT", good="GOOD_UNITS", defective="DEFECTIVE_UNITS",
    max_output="THEORETICAL_MAX_OUTPUT", category="REASON_CATEGORY",
)

# Columns of typed landed records.
RECORDS = MeasureColumns(
    planned="Planned_Time_Min", run="Run_Time_Min", downtime="Downtime_Min",
    actual="Actual_Output_Units", good="Good_Units", defective="Defective_Units",
    max_output="Theoretical_Max_Output",
)

# The sums the OEE ratio reads.
OEE_INPUTS = ["sum_planned", "sum_run", "sum_perf_num", "sum_perf_den", "sum_good", "sum_actual"]

def _long(name: str) -> Column:
    return F.col(name).cast("bigint")


def oee_sums(cols: MeasureColumns = STAR) -> list[Column]:
    """Additive bigint sums behind every measure; nulls are skipped.

    The performance sums only take rows where all four of its inputs are
    present, so a missing maximum cannot skew the ratio.
    """
    perf_ok = (
        F.col(cols.actual).isNotNull() & F.col(cols.planned).isNotNull()
        & F.col(cols.max_output).isNotNull() & F.col(cols.run).isNotNull()
    )
    out = [
        F.sum(_long(cols.planned)).alias("sum_planned"),
        F.sum(_long(cols.run)).alias("sum_run"),
        F.sum(F.when(perf_ok, _long(cols.actual) * _long(cols.planned))).alias("sum_perf_num"),
        F.sum(F.when(perf_ok, _long(cols.max_output) * _long(cols.run))).alias("sum_perf_den"),
        F.sum(_long(cols.good)).alias("sum_good"),
        F.sum(_long(cols.actual)).alias("sum_actual"),
        F.sum(_long(cols.defective)).alias("sum_defective"),
        F.sum(_long(cols.downtime)).alias("sum_downtime"),
    ]
    if cols.category is not None:
        cat = F.col(cols.category)
        out += [
            F.sum(F.when(cat == UNPLANNED_CATEGORY, _long(cols.downtime)).otherwise(F.lit(0).cast("bigint")))
            .alias("sum_unplanned"),
            F.sum(F.when(cat == PLANNED_CATEGORY, _long(cols.downtime)).otherwise(F.lit(0).cast("bigint")))
            .alias("sum_planned_stop"),
        ]
    return out


# The sums of ``oee_sums`` over star rows, by name.
SUM_NAMES = [
    "sum_planned", "sum_run", "sum_perf_num", "sum_perf_den", "sum_good", "sum_actual", "sum_defective",
    "sum_downtime", "sum_unplanned", "sum_planned_stop",
]


def summed_again(names: list[str] = SUM_NAMES) -> list[Column]:
    """The same sums over groups of rows that already carry them: sums add, ratios do not."""
    return [F.sum(name).alias(name) for name in names]


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def availability() -> Column:
    return ratio("sum_run", "sum_planned")


def performance() -> Column:
    return ratio("sum_perf_num", "sum_perf_den")


def quality() -> Column:
    return ratio("sum_good", "sum_actual")


def _nothing_made() -> Column:
    return (F.col("sum_planned") > 0) & (F.col("sum_actual") == 0)


def availability_pct() -> Column:
    return F.lit(100.0) * availability()


def performance_pct() -> Column:
    return F.lit(100.0) * performance()


def quality_pct() -> Column:
    return F.lit(100.0) * quality()


def oee_pct() -> Column:
    """100 * A * P * Q from unrounded fractions; 0 when planned > 0 and nothing was made."""
    return F.when(_nothing_made(), F.lit(0.0)).otherwise(
        F.lit(100.0) * availability() * performance() * quality()
    )


def oee_pct_from_pcts() -> Column:
    """The same OEE written as A% * P% * Q% / 10000, as record-level reports state it."""
    return F.when(_nothing_made(), F.lit(0.0)).otherwise(
        availability_pct() * performance_pct() * quality_pct() / F.lit(10000.0)
    )


def defect_rate_pct() -> Column:
    return F.lit(100.0) * ratio("sum_defective", "sum_actual")


def downtime_hours() -> Column:
    return F.col("sum_downtime").cast("double") / F.lit(60.0)


def unplanned_pct() -> Column:
    return F.lit(100.0) * ratio("sum_unplanned", "sum_downtime")


def row_oee_pct(cols: MeasureColumns = STAR) -> Column:
    """OEE of a single row, by the same formula as a one-row group."""
    planned = _long(cols.planned)
    actual = _long(cols.actual)
    a = ratio(_long(cols.run), planned)
    p = ratio(actual * planned, _long(cols.max_output) * _long(cols.run))
    q = ratio(_long(cols.good), actual)
    return F.when((planned > 0) & (actual == 0), F.lit(0.0)).otherwise(F.lit(100.0) * a * p * q)


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half up in double arithmetic: floor(x * 10^d + 0.5) / 10^d."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def oee_band(c: Column | str, red_below: float = 60.0, green_above: float = 75.0) -> Column:
    """Traffic light: Red below 60, Yellow 60-75 inclusive, Green above 75; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c < red_below, F.lit("Red"))
        .when(c <= green_above, F.lit("Yellow"))
        .when(c > green_above, F.lit("Green"))
    )


def severity(c: Column | str, critical: float = 40.0, high: float = 25.0) -> Column:
    """CRITICAL from 40, HIGH from 25, otherwise MODERATE (a null share included)."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c >= critical, F.lit("CRITICAL"))
        .when(c >= high, F.lit("HIGH"))
        .otherwise(F.lit("MODERATE"))
    )


def benchmark_gap(c: Column | str, target: float = 85.0) -> Column:
    """Points short of the world-class target; null when the value is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lit(float(target)) - c
