"""Named jobs: each reads the tables in a folder and returns one result DataFrame.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet dataset per table (``shift_records.parquet``,
``fact_oee_daily.parquet``, ``dim_machine.parquet`` and so on), and returns a
lazy DataFrame. Optional keyword parameters carry thresholds and slicers with
their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import analytics as A
from shopfloor.operators import backtest as BT
from shopfloor.operators import drivers as DR
from shopfloor.operators import forecast as FC
from shopfloor.operators import history as H
from shopfloor.operators import profiling as P
from shopfloor.operators import records as REC
from shopfloor.operators import reports as D
from shopfloor.operators import star_build as T
from shopfloor.operators import validation as V
from shopfloor.operators.wide import only_machines, wide_rows
from shopfloor.plans import mend as MD
from shopfloor.plans import merge as MG
from shopfloor.plans import refresh as RF
from shopfloor.plans import reload as LD
from shopfloor.runtime import tasks_for
from shopfloor.schema import LINE_KEY, MEASURE_COLUMNS
from shopfloor.sources import catalog as C
from shopfloor.sources import records as SRC
from shopfloor.sources.star import read_star, table_path
from shopfloor.sources.store import TableStore, default_root


def _wide(spark: SparkSession, tables_dir: str, machines: list[str] | None = None) -> DataFrame:
    """The reporting rows, of the chosen machine ids only if there are any."""
    star = read_star(spark, tables_dir)
    return wide_rows(star if machines is None else only_machines(star, machines))


# Analytical queries over the stored star.

def machine_oee_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every OEE measure per machine: availability, performance, quality, OEE, defects, downtime."""
    return A.machine_oee_scorecard(_wide(spark, tables_dir))


def oee_mean_of_rows_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, the plain mean of per-record OEE values."""
    return A.oee_mean_of_rows_by_machine(_wide(spark, tables_dir))


def rolling_oee_3m(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Each machine's monthly OEE with its rolling mean over the last three monthly rows."""
    return A.rolling_oee(_wide(spark, tables_dir), months)


def shift_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts ranked within each machine by OEE, best first."""
    return A.shift_ranking(_wide(spark, tables_dir))


def oee_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant OEE per month against the previous month, with a trend label."""
    return A.oee_month_over_month(_wide(spark, tables_dir))


def downtime_severity(spark: SparkSession, tables_dir: str, critical: float = 40.0, high: float = 25.0) -> DataFrame:
    """Each machine's downtime by type, flagged CRITICAL, HIGH or MODERATE by unplanned share."""
    return A.downtime_severity(_wide(spark, tables_dir), critical, high)


def machine_vs_plant(spark: SparkSession, tables_dir: str, world_class: float = 85.0,
                     critical: float = 60.0) -> DataFrame:
    """Each machine's OEE against the plant's, in four classes."""
    return A.machine_vs_plant(_wide(spark, tables_dir), world_class, critical)


def oee_drop_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Machine-months whose OEE falls sharply below the machine's recent months."""
    return A.oee_drop_anomalies(_wide(spark, tables_dir), threshold)


def approx_downtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile downtime per stop for each machine type."""
    return A.approx_downtime_quantiles(_wide(spark, tables_dir))


def oee_loss_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, planned minutes split into availability, speed and quality losses."""
    return A.oee_loss_minutes(_wide(spark, tables_dir))


def mtbf_mttr_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and month, breakdowns, mean run time between them and mean repair time."""
    return A.mtbf_mttr_by_machine(_wide(spark, tables_dir))


# Dashboard datasets over the stored star.

def plant_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant OEE, availability, performance and quality."""
    return D.plant_kpis(_wide(spark, tables_dir))


def machine_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines ordered by OEE with a traffic-light band."""
    return D.machine_ranking(_wide(spark, tables_dir))


def downtime_reason_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each downtime reason's share of downtime minutes."""
    return D.downtime_reason_share(_wide(spark, tables_dir))


def monthly_oee_trend(spark: SparkSession, tables_dir: str, target: float = 85.0) -> DataFrame:
    """Plant OEE per month against the world-class target."""
    return D.monthly_oee_trend(_wide(spark, tables_dir), target)


def machine_components(spark: SparkSession, tables_dir: str, machines: list[str] | None = None) -> DataFrame:
    """Availability, performance, quality and OEE of the chosen machines."""
    return D.machine_components(_wide(spark, tables_dir, machines), machines)


def machine_shift_oee(spark: SparkSession, tables_dir: str, machines: list[str] | None = None) -> DataFrame:
    """OEE by shift over the chosen machines."""
    return D.machine_shift_oee(_wide(spark, tables_dir, machines), machines)


def machine_downtime_reasons(spark: SparkSession, tables_dir: str,
                             machines: list[str] | None = None) -> DataFrame:
    """Downtime hours by reason over the chosen machines."""
    return D.machine_downtime_reasons(_wide(spark, tables_dir, machines), machines)


def machine_monthly_trend(spark: SparkSession, tables_dir: str, machines: list[str] | None = None,
                          target: float = 85.0) -> DataFrame:
    """Monthly OEE of each chosen machine against the world-class target."""
    return D.machine_monthly_trend(_wide(spark, tables_dir, machines), machines, target)


def shift_gap_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-shift and worst-shift OEE and the gap between them."""
    return D.shift_gap_kpis(_wide(spark, tables_dir))


def oee_by_machine_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE per machine type."""
    return D.oee_by_machine_type(_wide(spark, tables_dir))


def oee_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE per weekday, Monday first."""
    return D.oee_by_weekday(_wide(spark, tables_dir))


def defect_rate_by_machine_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect rate per machine type."""
    return D.defect_rate_by_machine_type(_wide(spark, tables_dir))


def monthly_oee_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly OEE series, one per shift."""
    return D.monthly_oee_by_shift(_wide(spark, tables_dir))


def downtime_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total downtime hours and the unplanned share of downtime."""
    return D.downtime_kpis(_wide(spark, tables_dir))


def downtime_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime hours per reason, largest first."""
    return D.downtime_by_reason(_wide(spark, tables_dir))


def monthly_downtime_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly downtime with each year's peak month flagged."""
    return D.monthly_downtime_peak(_wide(spark, tables_dir))


def machine_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-by-reason matrix of downtime minutes."""
    return D.machine_reason_breakdown(_wide(spark, tables_dir))


def machine_downtime_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime hours and unplanned share per machine, with severity bands."""
    return D.machine_downtime_table(_wide(spark, tables_dir))


def same_type_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's downtime against the least-downtime machine of its type."""
    return D.same_type_comparison(_wide(spark, tables_dir))


def shift_gap_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's Morning minus Night OEE."""
    return D.shift_gap_by_machine(_wide(spark, tables_dir))


def shift_gap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant's Morning minus Night OEE per month."""
    return D.shift_gap_by_month(_wide(spark, tables_dir))


def downtime_concentration(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The top k machines' share of plant downtime, with a running total."""
    return D.downtime_concentration(_wide(spark, tables_dir), k)


def oee_spread_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far OEE spreads across weekdays compared with across shifts."""
    return D.oee_spread_by_factor(_wide(spark, tables_dir))


def shift_handover_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine type, OEE of the shift after a breakdown shift against all other shifts."""
    return DR.shift_handover_effect(_wide(spark, tables_dir))


def controllable_downtime_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, the OEE it would reach without the downtime its own teams control."""
    return DR.controllable_downtime_potential(_wide(spark, tables_dir))


def oee_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's monthly OEE change, split into availability, performance and quality."""
    return DR.oee_change_drivers(_wide(spark, tables_dir))


# Landed records.

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SRC.read_landed(spark, table_path(tables_dir, "shift_records"))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R without file order (no global numbering)."""
    return SRC.typed_records(_raw(spark, tables_dir))


def _as_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with copies of landed lines left in.

    Copies are identical rows, so jobs whose result a copy cannot change
    (latest or first version by file order, distinct values, sketches) read
    this and skip the de-duplication shuffle.
    """
    return SRC.typed_records(_raw(spark, tables_dir), distinct=False)


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R with file order."""
    return SRC.scan_shift_records(spark, table_path(tables_dir, "shift_records"))


def scan_shift_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed records, one row per landed line, with file order."""
    return _numbered(spark, tables_dir)


def dedupe_first_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record in file order of each business key."""
    return T.dedupe_first_records(_numbered(spark, tables_dir))


def build_dim_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The machine dimension built from the records."""
    return T.build_dim_machine(_as_landed(spark, tables_dir))


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension built from the records' valid dates."""
    return T.build_dim_date(_as_landed(spark, tables_dir))


def build_fact_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production fact built from the records, numbered in file order."""
    records = _numbered(spark, tables_dir)
    return T.build_fact_oee(records, T.build_dim_machine(records))


def check_unresolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null foreign keys of the freshly built fact; any null blocks a load."""
    return V.check_unresolved_keys(build_fact_oee(spark, tables_dir))


def record_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each production record."""
    return REC.record_latest_version(_typed(spark, tables_dir))


def machine_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines whose records disagree on name, type or maximum."""
    return REC.machine_attribute_conflicts(_as_landed(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, limit_days: int = 14) -> DataFrame:
    """Per plant, how late records land after their production day."""
    return REC.late_arrival_report(_typed(spark, tables_dir), limit_days)


def plant_oee_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE per plant straight from the current landed records."""
    return REC.plant_oee_from_records(_as_landed(spark, tables_dir))


def records_vs_star_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which current records match, differ from or are missing in the stored fact."""
    return REC.records_vs_star_reconciliation(_as_landed(spark, tables_dir), read_star(spark, tables_dir))


def _winners(spark: SparkSession, tables_dir: str, carry: list[str]) -> DataFrame:
    """The current version of each production shift that can load into the star."""
    return MG.winning_records(_as_landed(spark, tables_dir), carry)


def machine_rebuild_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's periods between rebuilds, with the OEE reached in each."""
    return H.machine_rebuild_history(_winners(spark, tables_dir, [*H.ATTRIBUTES, *MEASURE_COLUMNS]))


def breakdowns_since_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of breakdown shifts by the number of shifts since the last planned maintenance."""
    return H.breakdowns_since_maintenance(_winners(spark, tables_dir, ["Machine_Type", "Downtime_Reason"]))


def missing_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled machine shifts that neither the stored star nor the landed records reported."""
    # Versions of a shift only matter by their key.
    keys = MG.merge_candidates(_as_landed(spark, tables_dir)).select(*REC.RECORD_KEY)
    rows = tasks_for(_raw(spark, tables_dir)) + tasks_for(read_star(spark, tables_dir).fact_oee_daily)
    return H.missing_shift_report(keys, _wide(spark, tables_dir), rows)


def late_record_impact(spark: SparkSession, tables_dir: str, grace_days: int = 14) -> DataFrame:
    """How far each month's published OEE moved once late and re-sent records were merged."""
    # Dealt by machine, copies of a line meet each other as well as the other versions of their shift.
    landed = MG.merge_candidates(_as_landed(spark, tables_dir)).repartition(tasks_for(_raw(spark, tables_dir)), "Machine_ID")
    return H.late_record_impact(landed.dropDuplicates(["Machine_ID", *LINE_KEY]), _wide(spark, tables_dir), grace_days)


def breakdown_forecast_backtest(spark: SparkSession, tables_dir: str, cut_off: dt.date = dt.date(2024, 10, 1),
                                store_root: str | None = None) -> DataFrame:
    """Breakdown risk of every shift from ``cut_off`` on, learned from earlier ones, beside what happened.

    The forecast's error and that of a constant forecast are published with the
    scores, as table ``forecast_errors``.
    """
    scored, errors = BT.backtest_breakdowns(_winners(spark, tables_dir, ["Downtime_Reason"]), cut_off)
    store = TableStore(spark, store_root or default_root(spark, "shopfloor_backtest"))
    version = store.publish({"forecast_scores": scored, "forecast_errors": errors}, note="breakdown backtest")
    return store.read("forecast_scores", version)


# Checks on the stored star.

def check_star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored star table's row count against its expected count."""
    return V.check_star_row_counts(read_star(spark, tables_dir))


def check_star_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows whose foreign key has no dimension row."""
    return V.check_star_orphans(read_star(spark, tables_dir))


def check_star_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, text length and primary-key checks of the stored star."""
    return V.check_star_constraints(read_star(spark, tables_dir))


def star_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All star checks with an overall pass or fail."""
    return V.star_validation_report(read_star(spark, tables_dir))


# Profiling of landed records.

def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of landed records and export columns."""
    return P.profile_shape(_typed(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per export column and in total."""
    return P.profile_nulls(_raw(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus records on the business key."""
    return P.profile_duplicates(_typed(spark, tables_dir), tasks_for(_raw(spark, tables_dir)))


def profile_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last production date as text."""
    # Copies of a line cannot move the range, so the lines are read as landed.
    return P.profile_date_range(SRC.null_tokens_to_null(_raw(spark, tables_dir).select("Date"), ["Date"]))


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct machines, shifts and downtime reasons."""
    # Copies of a line cannot change a distinct count, so the lines are read as landed.
    cols = P.CARDINALITY_COLUMNS
    return P.profile_cardinality(SRC.null_tokens_to_null(_raw(spark, tables_dir).select(*cols), cols))


def profile_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shifts and reasons in the order first seen."""
    return P.profile_distinct_values(_numbered(spark, tables_dir))


def profile_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure values outside their sanity bounds."""
    return P.profile_ranges(SRC.distinct_lines(P.out_of_range(_as_landed(spark, tables_dir))))


def profile_no_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No Downtime records and those still reporting downtime."""
    return P.profile_no_downtime(_typed(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profiling check as one report table."""
    return P.profile_report(_raw(spark, tables_dir), _numbered(spark, tables_dir))


# Loads and publishing. Each writes a new version to a table store under the
# session's warehouse folder (or ``store_root``) and never into ``tables_dir``.

def star_full_reload(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Full reload of the star from the landed records; returns the gate or validation rows."""
    root = store_root or default_root(spark, "shopfloor_star")
    try:
        return LD.star_full_reload(spark, table_path(tables_dir, "shift_records"), root).report
    except LD.LoadRejected as rejected:
        return rejected.report


def star_load_with_quarantine(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the star from resolvable records; returns the quarantined records."""
    root = store_root or default_root(spark, "shopfloor_star_quarantine")
    _, quarantine = LD.star_load_with_quarantine(spark, table_path(tables_dir, "shift_records"), root)
    return quarantine


def repair_and_load_records(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the star from clean and repaired records; returns every repair and every record that still fails."""
    root = store_root or default_root(spark, "shopfloor_star_repaired")
    _, listed = LD.repair_and_load_records(spark, table_path(tables_dir, "shift_records"), root)
    return listed


def mend_stored_star(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     keep_last: bool = False) -> DataFrame:
    """Publish the stored star without orphans and repeated business keys; returns what was taken out."""
    root = store_root or default_root(spark, "shopfloor_star_mended")
    _, removed, _ = MD.mend_stored_star(read_star(spark, tables_dir), root, keep_last)
    return removed.select("FACT_SK", "reason")


def publish_star_catalog(spark: SparkSession, tables_dir: str, database: str = "shopfloor_oee") -> DataFrame:
    """Publish the stored star as catalog tables that SQL users find by name; returns their listing."""
    return C.publish_star_catalog(read_star(spark, tables_dir), database)


def star_incremental_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the landed records into the stored star; returns the merged fact rows."""
    root = store_root or default_root(spark, "shopfloor_star_merged")
    result = MG.star_incremental_merge(read_star(spark, tables_dir), _as_landed(spark, tables_dir), root)
    return MG.merged_fact_rows(result.star)


def reporting_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish every reporting dataset from one snapshot; returns rows per dataset."""
    root = store_root or default_root(spark, "shopfloor_reports")
    return RF.reporting_refresh(spark, read_star(spark, tables_dir), root)


def approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of high-cardinality record columns."""
    # Sketches ignore repeats, so the lines are read as landed, null tokens as null.
    cols = P.APPROX_CARDINALITY_COLUMNS
    return P.approx_profile_cardinality(SRC.null_tokens_to_null(_raw(spark, tables_dir).select(*cols), cols))


def breakdown_risk_forecast(spark: SparkSession, tables_dir: str, half_life_days: float = 90.0,
                            prior_strength: float = 20.0) -> DataFrame:
    """Chance of an unplanned breakdown in each machine's next shift of each kind."""
    return FC.breakdown_risk_forecast(read_star(spark, tables_dir), _as_landed(spark, tables_dir), half_life_days,
                                      prior_strength)
