"""Machine histories: what happened to each machine, shift after shift.

These jobs order a machine's production shifts by day and then Morning,
Afternoon, Night. Their input holds one row per machine, day and shift, so even
the busiest machine has no more rows than its calendar has shifts; a window
over one machine therefore stays small, however much was landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import measures as M
from shopfloor.functions.dates import utc_date
from shopfloor.operators.records import RECORD_KEY
from shopfloor.operators.star_build import shift_key
from shopfloor.operators.wide import OEE_SQL, OEE_SUMS_SQL, WIDE_ROWS_SQL
from shopfloor.plans.merge import WINNERS_SQL
from shopfloor.runtime import materialize, session_time_zone, tasks_for
from shopfloor.schema import FILE_ORDER_COLUMNS, MEASURE_COLUMNS

ATTRIBUTES = ["Machine_Name", "Machine_Type", "Theoretical_Max_Output"]
MAINTENANCE = "Planned Maintenance"
BREAKDOWN = "Unplanned Breakdown"


def _by_machine() -> Window:
    return Window.partitionBy("Machine_ID").orderBy("record_date", shift_key("Shift"))


def machine_rebuild_history(winners: DataFrame) -> DataFrame:
    """One row per machine and period of unchanged attributes, with the OEE reached in it.

    A rebuild changes a machine's name, type or theoretical maximum. A period
    is a longest run of consecutive shifts with equal attributes (nulls are
    equal), so a machine that returns to earlier attributes starts a new one.
    """
    attributes = F.struct(*ATTRIBUTES)
    # The first shift has no earlier one: null differs from any struct.
    changed = ~attributes.eqNullSafe(F.lag(attributes).over(_by_machine()))
    flagged = winners.withColumn("_new", changed.cast("bigint"))
    periods = flagged.withColumn("period", F.sum("_new").over(_by_machine()))
    return (
        periods.groupBy("Machine_ID", "period", *ATTRIBUTES)
        .agg(
            F.min("record_date").alias("first_date"), F.max("record_date").alias("last_date"),
            F.count(F.lit(1)).alias("records"), *M.oee_sums(M.RECORDS),
        )
        .select("Machine_ID", "period", *ATTRIBUTES, "first_date", "last_date", "records",
                M.oee_pct_from_pcts().alias("oee_pct"))
    )


def breakdowns_since_maintenance(winners: DataFrame) -> DataFrame:
    """Share of breakdown shifts by machine type and number of shifts since the last planned maintenance.

    The shift after a maintenance has age 1; a maintenance shift itself has the
    age reached since the one before it. Shifts before a machine's first
    maintenance have no age and are left out.
    """
    place = F.row_number().over(_by_machine())
    earlier = _by_machine().rowsBetween(Window.unboundedPreceding, -1)
    placed = winners.withColumn("_place", place)
    last = F.max(F.when(F.col("Downtime_Reason") == MAINTENANCE, F.col("_place"))).over(earlier)
    aged = placed.withColumn("shifts_since", (F.col("_place") - last).cast("bigint"))
    return (
        aged.where(F.col("shifts_since").isNotNull())
        .groupBy("Machine_Type", "shifts_since")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("Downtime_Reason") == BREAKDOWN).cast("bigint").alias("breakdowns"),
        )
        .withColumn("breakdown_pct", F.lit(100.0) * M.ratio("breakdowns", "records"))
    )


# The schedule has three shifts on Monday to Friday and two on Saturday.
SLOTS_PER_WEEK = 17


def slots_before(day: Column) -> Column:
    """Scheduled shifts from a fixed Monday until the start of a day.

    A difference of two such numbers counts the scheduled shifts between two
    days, so no job has to generate a calendar.
    """
    monday = F.lit("1970-01-05").cast("date")
    days = F.datediff(day, monday).cast("bigint")
    week, weekday = F.floor(days / F.lit(7)).cast("bigint"), F.pmod(days, F.lit(7).cast("bigint"))
    return week * SLOTS_PER_WEEK + F.least(weekday * 3, F.lit(SLOTS_PER_WEEK).cast("bigint"))


def missing_shift_report(winners: DataFrame, wide: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per machine: scheduled shifts that neither the stored star nor the landed records reported.

    The schedule is Morning, Afternoon and Night from Monday to Saturday,
    without Saturday Night. It runs from a machine's first to its last reported
    day. ``longest_gap`` counts missing shifts that follow each other in the
    schedule, so a Sunday neither breaks a gap nor lengthens it. ``partitions``
    spares counting the rows first, where their number is known.
    """
    stored = wide.select(
        F.col("FULL_DATE").alias("record_date"), F.col("MACHINE_ID").alias("Machine_ID"),
        F.col("SHIFT_NAME").alias("Shift"),
    )
    both = winners.select(*RECORD_KEY).unionByName(stored)
    # Dealt by machine, for the distinct keys as well as for the order of each machine's shifts.
    reported = both.repartition(partitions or tasks_for(both), "Machine_ID").distinct()
    weekday, shift = F.weekday("record_date"), shift_key("Shift")
    scheduled = shift.isNotNull() & ((weekday < 5) | ((weekday == 5) & (shift < 3)))
    slots = reported.withColumn("slot", F.when(scheduled, slots_before(F.col("record_date")) + shift - 1))
    previous = F.lag("slot").over(Window.partitionBy("Machine_ID").orderBy(F.col("slot").asc_nulls_first()))
    machines = (
        slots.withColumn("gap", F.col("slot") - previous - 1)
        .groupBy("Machine_ID")
        .agg(
            F.min("record_date").alias("first_date"), F.max("record_date").alias("last_date"),
            F.count("slot").alias("reported_shifts"),
            F.count_if(F.col("slot").isNull()).cast("bigint").alias("unscheduled_shifts"),
            F.min("slot").alias("_first"), F.max("slot").alias("_last"), F.max("gap").alias("_gap"),
        )
    )
    begin, end = slots_before(F.col("first_date")), slots_before(F.date_add("last_date", 1))
    # Missing shifts at both ends, or all of them if every reported shift is unscheduled.
    gaps = F.greatest(F.col("_gap"), F.col("_first") - begin, end - 1 - F.col("_last"))
    return machines.select(
        "Machine_ID", "first_date", "last_date", (end - begin).alias("expected_shifts"), "reported_shifts",
        (end - begin - F.col("reported_shifts")).alias("missing_shifts"), "unscheduled_shifts",
        F.coalesce(gaps, end - begin).alias("longest_gap"),
    )


def late_record_impact(candidates: DataFrame, wide: DataFrame, grace_days: int = 14) -> DataFrame:
    """Per month: plant OEE as published after ``grace_days``, and once late and re-sent records were merged.

    The published state admits records that landed at most ``grace_days`` after
    the last day of their month; the final state admits all. In each, the last
    admitted record of a business key replaces the stored rows of that key.
    Both states come from one aggregate over the records. ``candidates`` holds
    each landed line once.
    """
    landed = utc_date("Received_At", session_time_zone(candidates.sparkSession))
    admitted = landed <= F.date_add(F.last_day("record_date"), grace_days)
    values = ["Theoretical_Max_Output", *MEASURE_COLUMNS]
    version = F.struct(*FILE_ORDER_COLUMNS, *values)
    keys = materialize(
        candidates.groupBy(*RECORD_KEY).agg(
            F.max(version).alias("final"), F.max(F.when(admitted, version)).alias("published"),
            F.count_if(~admitted).cast("bigint").alias("late"),
        )
    )

    def states(rows: DataFrame, day: str, final: Column, published: Column, late: Column) -> DataFrame:
        """Two rows for each input row: one for each state that holds it."""
        both = F.array(
            F.struct(F.lit(True).alias("is_final"), final.alias("row"), late.alias("late")),
            F.struct(F.lit(False).alias("is_final"), published.alias("row"), F.lit(0).cast("bigint").alias("late")),
        )
        rows = rows.select(F.year(day).alias("YEAR_NUM"), F.month(day).alias("MONTH_NUM"), F.explode(both).alias("s"))
        rows = rows.where("s.row is not null")
        return rows.select("YEAR_NUM", "MONTH_NUM", "s.is_final", "s.late", *[f"s.row.{v}" for v in values])

    landed_rows = states(keys, "record_date", F.col("final"), F.col("published"), F.col("late"))
    replaced = keys.select(
        F.col("record_date").alias("FULL_DATE"), F.col("Machine_ID").alias("MACHINE_ID"),
        F.col("Shift").alias("SHIFT_NAME"), F.lit(True).alias("in_final"),
        F.col("published").isNotNull().alias("in_published"),
    )
    stored_names = ["THEORETICAL_MAX_OUTPUT", "PLANNED_TIME_MIN", "RUN_TIME_MIN", "DOWNTIME_MIN", "ACTUAL_OUTPUT",
                    "GOOD_UNITS", "DEFECTIVE_UNITS"]
    row = F.struct(*[F.col(s).alias(v) for s, v in zip(stored_names, values)])
    stored = wide.join(replaced, ["FULL_DATE", "MACHINE_ID", "SHIFT_NAME"], "left")
    stored_rows = states(
        stored, "FULL_DATE", F.when(F.col("in_final").isNull(), row),
        F.when(~F.coalesce("in_published", F.lit(False)), row), F.lit(0).cast("bigint"),
    )
    months = (
        landed_rows.unionByName(stored_rows).groupBy("YEAR_NUM", "MONTH_NUM", "is_final")
        .agg(F.sum("late").alias("late"), *M.oee_sums(M.RECORDS))
        .withColumn("oee_pct", M.oee_pct())
    )
    return (
        months.groupBy("YEAR_NUM", "MONTH_NUM")
        .agg(
            F.max(F.when(~F.col("is_final"), F.col("oee_pct"))).alias("published_oee_pct"),
            F.max(F.when(F.col("is_final"), F.col("oee_pct"))).alias("final_oee_pct"),
            F.sum("late").alias("late_records"), F.bool_or("is_final").alias("_final"),
        )
        .where("_final")
        .select("YEAR_NUM", "MONTH_NUM", "published_oee_pct", "final_oee_pct",
                (F.col("final_oee_pct") - F.col("published_oee_pct")).alias("change_pts"), "late_records")
    )


# Reference SQL (DuckDB).
_ORDERED_SQL = """
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Machine_ID ORDER BY record_date,
                 CASE Shift WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 ELSE 3 END) AS place FROM win)
"""

MACHINE_REBUILD_HISTORY_SQL = "WITH " + WINNERS_SQL + "," + _ORDERED_SQL + """,
runs AS (SELECT *, place - ROW_NUMBER() OVER (PARTITION BY Machine_ID, Machine_Name, Machine_Type,
                                                          Theoretical_Max_Output ORDER BY place) AS run FROM v),
g AS (SELECT Machine_ID, Machine_Name, Machine_Type, Theoretical_Max_Output, MIN(place) AS begin_place,
             MIN(record_date) AS first_date, MAX(record_date) AS last_date, COUNT(*) AS records,
             SUM(Planned_Time_Min) AS sp, SUM(Run_Time_Min) AS sr, SUM(Actual_Output_Units) AS sa, SUM(Good_Units) AS sg,
             SUM(CASE WHEN Theoretical_Max_Output IS NOT NULL
                      THEN CAST(Actual_Output_Units AS BIGINT) * Planned_Time_Min END) AS pn,
             SUM(CAST(Theoretical_Max_Output AS BIGINT) * Run_Time_Min) AS pd
      FROM runs GROUP BY Machine_ID, Machine_Name, Machine_Type, Theoretical_Max_Output, run)
SELECT Machine_ID, ROW_NUMBER() OVER (PARTITION BY Machine_ID ORDER BY begin_place) AS period, Machine_Name,
       Machine_Type, Theoretical_Max_Output, first_date, last_date, records,
       CASE WHEN sp > 0 AND sa = 0 THEN 0.0
            ELSE 100.0 * (CAST(sr AS DOUBLE) / CAST(NULLIF(sp, 0) AS DOUBLE)) * (CAST(pn AS DOUBLE)
                 / CAST(NULLIF(pd, 0) AS DOUBLE)) * (CAST(sg AS DOUBLE) / CAST(NULLIF(sa, 0) AS DOUBLE)) END AS oee_pct
FROM g
"""

BREAKDOWNS_SINCE_MAINTENANCE_SQL = "WITH " + WINNERS_SQL + "," + _ORDERED_SQL + """,
aged AS (SELECT a.Machine_Type, a.Downtime_Reason,
                a.place - (SELECT MAX(b.place) FROM v b WHERE b.Machine_ID = a.Machine_ID AND b.place < a.place
                           AND b.Downtime_Reason = 'Planned Maintenance') AS shifts_since FROM v a)
SELECT Machine_Type, shifts_since, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE Downtime_Reason = 'Unplanned Breakdown') AS breakdowns,
       100.0 * CAST(COUNT(*) FILTER (WHERE Downtime_Reason = 'Unplanned Breakdown') AS DOUBLE) / COUNT(*) AS breakdown_pct
FROM aged WHERE shifts_since IS NOT NULL GROUP BY Machine_Type, shifts_since
"""

# Generates every scheduled shift of every machine, unlike the job.
MISSING_SHIFT_REPORT_SQL = "WITH " + WINNERS_SQL + "," + WIDE_ROWS_SQL + """,
rep AS (SELECT Machine_ID, record_date AS d, Shift FROM win UNION SELECT MACHINE_ID, FULL_DATE, SHIFT_NAME FROM w),
span AS (SELECT Machine_ID, MIN(d) AS first_date, MAX(d) AS last_date FROM rep GROUP BY Machine_ID),
shifts AS (SELECT * FROM (VALUES ('Morning', 1), ('Afternoon', 2), ('Night', 3)) AS t(Shift, s)),
days AS (SELECT Machine_ID, first_date, last_date,
                unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS d FROM span),
sched AS (SELECT days.*, Shift, s, ROW_NUMBER() OVER (PARTITION BY Machine_ID ORDER BY d, s) AS slot FROM days, shifts
          WHERE isodow(d) < 6 OR (isodow(d) = 6 AND s < 3)),
marked AS (SELECT sched.*, rep.d IS NOT NULL AS seen FROM sched
           LEFT JOIN rep ON rep.Machine_ID = sched.Machine_ID AND rep.d = sched.d AND rep.Shift = sched.Shift),
runs AS (SELECT *, slot - ROW_NUMBER() OVER (PARTITION BY Machine_ID, seen ORDER BY slot) AS run FROM marked),
gaps AS (SELECT Machine_ID, MAX(n) AS longest FROM (SELECT Machine_ID, COUNT(*) AS n FROM runs WHERE NOT seen
                                                     GROUP BY Machine_ID, run) GROUP BY Machine_ID),
counts AS (SELECT Machine_ID, COUNT(*) AS expected, COUNT(*) FILTER (WHERE seen) AS reported FROM marked GROUP BY Machine_ID),
total AS (SELECT Machine_ID, COUNT(*) AS n FROM rep GROUP BY Machine_ID)
SELECT span.Machine_ID, first_date, last_date, COALESCE(expected, 0) AS expected_shifts,
       COALESCE(reported, 0) AS reported_shifts, COALESCE(expected - reported, 0) AS missing_shifts,
       total.n - COALESCE(reported, 0) AS unscheduled_shifts, COALESCE(longest, 0) AS longest_gap
FROM span JOIN total USING (Machine_ID) LEFT JOIN counts USING (Machine_ID) LEFT JOIN gaps USING (Machine_ID)
"""


def _late_impact_sql() -> str:
    def state(name: str, admitted: str) -> str:
        return f"""
{name}_rec AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY record_date, Machine_ID, Shift
                                                  ORDER BY file_order DESC) AS k FROM l WHERE {admitted}) WHERE k = 1),
{name}_rows AS (
  SELECT record_date AS d, Theoretical_Max_Output AS THEORETICAL_MAX_OUTPUT, Planned_Time_Min AS PLANNED_TIME_MIN,
         Run_Time_Min AS RUN_TIME_MIN, Downtime_Min AS DOWNTIME_MIN, Actual_Output_Units AS ACTUAL_OUTPUT,
         Good_Units AS GOOD_UNITS, Defective_Units AS DEFECTIVE_UNITS, '' AS REASON_CATEGORY FROM {name}_rec
  UNION ALL
  SELECT FULL_DATE, THEORETICAL_MAX_OUTPUT, PLANNED_TIME_MIN, RUN_TIME_MIN, DOWNTIME_MIN, ACTUAL_OUTPUT, GOOD_UNITS,
         DEFECTIVE_UNITS, '' FROM w WHERE NOT EXISTS (SELECT 1 FROM {name}_rec x WHERE x.record_date = w.FULL_DATE
                                                   AND x.Machine_ID = w.MACHINE_ID AND x.Shift = w.SHIFT_NAME)),
{name}_sums AS (SELECT year(d) AS y, month(d) AS m, {OEE_SUMS_SQL.replace(
            'CAST(SUM(CAST(ACTUAL_OUTPUT AS BIGINT) * PLANNED_TIME_MIN) AS BIGINT)',
            'CAST(SUM(CASE WHEN THEORETICAL_MAX_OUTPUT IS NOT NULL THEN CAST(ACTUAL_OUTPUT AS BIGINT) * PLANNED_TIME_MIN END) AS BIGINT)')}
          FROM {name}_rows GROUP BY ALL),
{name} AS (SELECT y, m, {OEE_SQL} AS oee FROM {name}_sums)"""

    return "WITH " + WINNERS_SQL + "," + WIDE_ROWS_SQL + """,
l AS (SELECT *, CAST(timezone('UTC', Received_At) AS DATE) <= last_day(record_date) + 14 AS intime FROM cand),
late AS (SELECT year(record_date) AS y, month(record_date) AS m, COUNT(*) FILTER (WHERE NOT intime) AS n FROM l GROUP BY ALL),
""" + state("fin", "TRUE") + "," + state("pub", "intime") + """
SELECT CAST(fin.y AS INTEGER) AS YEAR_NUM, CAST(fin.m AS INTEGER) AS MONTH_NUM, pub.oee AS published_oee_pct,
       fin.oee AS final_oee_pct, fin.oee - pub.oee AS change_pts, COALESCE(late.n, 0) AS late_records
FROM fin LEFT JOIN pub ON fin.y = pub.y AND fin.m = pub.m LEFT JOIN late ON fin.y = late.y AND fin.m = late.m
"""


LATE_RECORD_IMPACT_SQL = _late_impact_sql()
