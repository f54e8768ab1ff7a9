"""The reporting row set: stored fact rows joined to their four dimensions.

Each stored fact row counts once per FACT_SK (a chunk loaded twice gives
identical copies), is inner-joined on its four keys, and drops out when any
dimension row is missing. Repeated business keys all count. Every report and
analytical query aggregates these rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.runtime import DEFAULT_BROADCAST_ROWS, lookup_side, row_count_at_most, tasks_for
from shopfloor.sources.star import Star

FACT_COLUMNS = [
    "FACT_SK", "DATE_KEY", "MACHINE_SK", "SHIFT_SK", "REASON_SK",
    "PLANNED_TIME_MIN", "RUN_TIME_MIN", "DOWNTIME_MIN", "ACTUAL_OUTPUT",
    "GOOD_UNITS", "DEFECTIVE_UNITS",
]
DATE_ATTRS = ["DATE_KEY", "FULL_DATE", "YEAR_NUM", "MONTH_NUM", "WEEKDAY_NUM", "WEEKDAY"]
MACHINE_ATTRS = ["MACHINE_SK", "MACHINE_ID", "MACHINE_NAME", "MACHINE_TYPE", "THEORETICAL_MAX_OUTPUT"]
SHIFT_ATTRS = ["SHIFT_SK", "SHIFT_NAME"]
REASON_ATTRS = ["REASON_SK", "REASON_NAME", "REASON_CATEGORY", "CONTROLLABLE"]


def distinct_facts(fact: DataFrame, keys_unique: bool = False) -> DataFrame:
    """One row per FACT_SK; rows sharing a FACT_SK are identical copies.

    Copies can sit anywhere, so this is a shuffle on FACT_SK (of the columns
    a query reads only). When the keys are known to be unique it is skipped.
    """
    fact = fact.select(*FACT_COLUMNS)
    return fact if keys_unique else fact.repartition(tasks_for(fact), "FACT_SK").dropDuplicates(["FACT_SK"])


def wide_rows(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Fact rows with the dimension attributes reports group by.

    Shift and reason are fixed tables and the date dimension holds one row
    per calendar day, so all three are broadcast. The machine dimension grows
    with the plant: it is broadcast only after its row count is checked
    against ``max_broadcast_rows``, otherwise it is joined by shuffle.
    """
    machines = star.dim_machine.select(*MACHINE_ATTRS)
    fits = row_count_at_most(machines, max_broadcast_rows)
    return (
        distinct_facts(star.fact_oee_daily, star.fact_keys_unique)
        .join(F.broadcast(star.dim_date.select(*DATE_ATTRS)), "DATE_KEY")
        .join(lookup_side(machines, fits), "MACHINE_SK")
        .join(F.broadcast(star.dim_shift.select(*SHIFT_ATTRS)), "SHIFT_SK")
        .join(F.broadcast(star.dim_downtime_reason.select(*REASON_ATTRS)), "REASON_SK")
    )


def only_machines(star: Star, machines: list[str]) -> Star:
    """The star with the chosen machine ids only.

    Their keys filter the fact where it is read, so the de-duplication shuffles
    no row of other machines. The keys are as few as the ids asked for.
    """
    chosen = star.dim_machine.where(F.col("MACHINE_ID").isin(list(machines)))
    facts = star.fact_oee_daily.join(F.broadcast(chosen.select("MACHINE_SK")), "MACHINE_SK", "left_semi")
    return replace(star, dim_machine=chosen, fact_oee_daily=facts)


def slice_machines(wide: DataFrame, machines: list[str] | None) -> DataFrame:
    """Keep the rows of the chosen machine ids (exact match); None keeps every machine."""
    if machines is None:
        return wide
    return wide.where(F.col("MACHINE_ID").isin(list(machines)))


# Reference SQL (DuckDB) for the same row set and sums, shared by the
# reference queries of the reporting jobs.
WIDE_ROWS_SQL = """
fact AS (SELECT DISTINCT * FROM fact_oee_daily),
w AS (
  SELECT f.*, d.FULL_DATE, d.YEAR_NUM, d.MONTH_NUM, d.WEEKDAY_NUM, d.WEEKDAY,
         m.MACHINE_ID, m.MACHINE_NAME, m.MACHINE_TYPE, m.THEORETICAL_MAX_OUTPUT,
         s.SHIFT_NAME, r.REASON_NAME, r.REASON_CATEGORY, r.CONTROLLABLE
  FROM fact f
  JOIN dim_date d ON f.DATE_KEY = d.DATE_KEY
  JOIN dim_machine m ON f.MACHINE_SK = m.MACHINE_SK
  JOIN dim_shift s ON f.SHIFT_SK = s.SHIFT_SK
  JOIN dim_downtime_reason r ON f.REASON_SK = r.REASON_SK)
"""

OEE_SUMS_SQL = """
  CAST(SUM(PLANNED_TIME_MIN) AS BIGINT) AS sum_planned,
  CAST(SUM(RUN_TIME_MIN) AS BIGINT) AS sum_run,
  CAST(SUM(CAST(ACTUAL_OUTPUT AS BIGINT) * PLANNED_TIME_MIN) AS BIGINT) AS sum_perf_num,
  CAST(SUM(CAST(THEORETICAL_MAX_OUTPUT AS BIGINT) * RUN_TIME_MIN) AS BIGINT) AS sum_perf_den,
  CAST(SUM(GOOD_UNITS) AS BIGINT) AS sum_good,
  CAST(SUM(ACTUAL_OUTPUT) AS BIGINT) AS sum_actual,
  CAST(SUM(DEFECTIVE_UNITS) AS BIGINT) AS sum_defective,
  CAST(SUM(DOWNTIME_MIN) AS BIGINT) AS sum_downtime,
  CAST(SUM(CASE WHEN REASON_CATEGORY = 'Unplanned' THEN DOWNTIME_MIN ELSE 0 END) AS BIGINT) AS sum_unplanned,
  CAST(SUM(CASE WHEN REASON_CATEGORY = 'Planned' THEN DOWNTIME_MIN ELSE 0 END) AS BIGINT) AS sum_planned_stop
"""


def _sql_ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / CAST(NULLIF({den}, 0) AS DOUBLE))"


AVAILABILITY_SQL = f"100.0 * {_sql_ratio('sum_run', 'sum_planned')}"
PERFORMANCE_SQL = f"100.0 * {_sql_ratio('sum_perf_num', 'sum_perf_den')}"
QUALITY_SQL = f"100.0 * {_sql_ratio('sum_good', 'sum_actual')}"
OEE_SQL = (
    "CASE WHEN sum_planned > 0 AND sum_actual = 0 THEN 0.0 ELSE 100.0 * "
    f"{_sql_ratio('sum_run', 'sum_planned')} * {_sql_ratio('sum_perf_num', 'sum_perf_den')} * "
    f"{_sql_ratio('sum_good', 'sum_actual')} END"
)
DEFECT_RATE_SQL = f"100.0 * {_sql_ratio('sum_defective', 'sum_actual')}"
DOWNTIME_HOURS_SQL = "(CAST(sum_downtime AS DOUBLE) / 60.0)"
UNPLANNED_SQL = f"100.0 * {_sql_ratio('sum_unplanned', 'sum_downtime')}"
