"""Streaming daily OEE per machine, kept current as late and re-sent records arrive.

Records stream in from landed files. A streaming aggregate keeps the latest
version in file order of each business key (date, machine, shift), one small row
of state for each. Versions that a batch changed are appended to a log;
``current_monitor`` takes the latest version of each key from it and sums them
by machine and day. Nothing is dropped for lateness. A batch replayed after a
restart appends versions that the log already has, which changes no maximum:
the sink is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions import measures as M
from shopfloor.operators.records import current_records
from shopfloor.sources.records import RECORDS_SQL
from shopfloor.streaming.ingest import landed_stream, type_lines

MONITOR_COLUMNS = [
    "Machine_ID", "record_date", "planned_min", "run_min", "downtime_min", "actual_units",
    "good_units", "availability_pct", "performance_pct", "quality_pct", "oee_pct",
]
RECORD_KEY = ["Machine_ID", "record_date", "Shift"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The file order comes first, so that the largest struct is the latest version.
VERSION_FIELDS = [
    "Received_At", "Source_File", "Row_In_File", "Planned_Time_Min", "Run_Time_Min", "Downtime_Min",
    "Actual_Output_Units", "Good_Units", "Defective_Units", "Theoretical_Max_Output",
]


def latest_versions(records: DataFrame) -> DataFrame:
    """Streaming (or batch) typed records -> the latest ``version`` of each business key."""
    keyed = records.where(F.col("record_date").isNotNull() & F.col("Machine_ID").isNotNull())
    return keyed.groupBy(*RECORD_KEY).agg(F.max(F.struct(*VERSION_FIELDS)).alias("version"))


def start_monitor(spark: SparkSession, landing_dir: str, log_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the monitor; versions that changed are appended to ``log_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log_path)

    records = type_lines(landed_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        latest_versions(records).writeStream.outputMode("update")
        .foreachBatch(write).option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # One row of state for each shift ever reported is too much for the heap, so
    # state is kept on disk. A query takes the setting over when it starts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def current_monitor(spark: SparkSession, log_path: str) -> DataFrame:
    """Each machine's daily OEE from the latest logged version of every business key."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy(*RECORD_KEY).agg(F.max("version").alias("version"))
    return _daily_oee(latest.select(*RECORD_KEY, "version.*"))


def machine_daily_oee(records: DataFrame) -> DataFrame:
    """Batch equivalent of the monitor's final state, from typed records."""
    return _daily_oee(current_records(records))


def _daily_oee(current: DataFrame) -> DataFrame:
    """One row per machine and day from the counting record of each business key."""
    return (
        current.groupBy("Machine_ID", "record_date")
        .agg(
            F.sum(F.col("Planned_Time_Min").cast("bigint")).alias("planned_min"),
            F.sum(F.col("Run_Time_Min").cast("bigint")).alias("run_min"),
            F.sum(F.col("Downtime_Min").cast("bigint")).alias("downtime_min"),
            F.sum(F.col("Actual_Output_Units").cast("bigint")).alias("actual_units"),
            F.sum(F.col("Good_Units").cast("bigint")).alias("good_units"),
            *M.oee_sums(M.RECORDS),
        )
        .select(
            "Machine_ID", "record_date", "planned_min", "run_min", "downtime_min", "actual_units", "good_units",
            M.availability_pct().alias("availability_pct"),
            M.performance_pct().alias("performance_pct"),
            M.quality_pct().alias("quality_pct"),
            M.oee_pct_from_pcts().alias("oee_pct"),
        )
    )


def _monitor_sql() -> str:
    return "WITH " + RECORDS_SQL + """,
cur AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_date, Machine_ID, Shift ORDER BY file_order DESC) AS k
  FROM r WHERE record_date IS NOT NULL AND Machine_ID IS NOT NULL) WHERE k = 1),
g AS (SELECT Machine_ID, record_date,
        CAST(SUM(Planned_Time_Min) AS BIGINT) AS planned_min, CAST(SUM(Run_Time_Min) AS BIGINT) AS run_min,
        CAST(SUM(Downtime_Min) AS BIGINT) AS downtime_min, CAST(SUM(Actual_Output_Units) AS BIGINT) AS actual_units,
        CAST(SUM(Good_Units) AS BIGINT) AS good_units,
        CAST(SUM(CASE WHEN Actual_Output_Units IS NOT NULL AND Planned_Time_Min IS NOT NULL
                       AND Theoretical_Max_Output IS NOT NULL AND Run_Time_Min IS NOT NULL
                      THEN CAST(Actual_Output_Units AS BIGINT) * Planned_Time_Min END) AS BIGINT) AS pn,
        CAST(SUM(CASE WHEN Actual_Output_Units IS NOT NULL AND Planned_Time_Min IS NOT NULL
                       AND Theoretical_Max_Output IS NOT NULL AND Run_Time_Min IS NOT NULL
                      THEN CAST(Theoretical_Max_Output AS BIGINT) * Run_Time_Min END) AS BIGINT) AS pd
      FROM cur GROUP BY Machine_ID, record_date),
p AS (SELECT *, 100.0 * (CAST(run_min AS DOUBLE) / CAST(NULLIF(planned_min, 0) AS DOUBLE)) AS availability_pct,
             100.0 * (CAST(pn AS DOUBLE) / CAST(NULLIF(pd, 0) AS DOUBLE)) AS performance_pct,
             100.0 * (CAST(good_units AS DOUBLE) / CAST(NULLIF(actual_units, 0) AS DOUBLE)) AS quality_pct FROM g)
SELECT Machine_ID, record_date, planned_min, run_min, downtime_min, actual_units, good_units,
       availability_pct, performance_pct, quality_pct,
       CASE WHEN planned_min > 0 AND actual_units = 0 THEN 0.0
            ELSE availability_pct * performance_pct * quality_pct / 10000.0 END AS oee_pct
FROM p
"""


# Reference SQL (DuckDB) for the monitor's state once every landed record is in.
STREAMING_MACHINE_OEE_MONITOR_SQL = _monitor_sql()
