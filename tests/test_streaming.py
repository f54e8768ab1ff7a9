"""Streaming ingest and monitor over made-up landing files, with a stop and restart."""

import datetime as dt
import os

from shopfloor.sources import records as SRC
from shopfloor.streaming import monitor
from tests.conftest import assert_rows_match, spark_rows
from tests.fixtures import FIVE_ROWS, landed


def _landings(spark):
    first = landed(spark, FIVE_ROWS[:3], source="landing/PL01/2024-W01.csv", received=dt.datetime(2024, 1, 8))
    # A later file re-sends a corrected version of an earlier record (made up).
    second = landed(spark, [FIVE_ROWS[0][:10] + (300, 290, 10)] + FIVE_ROWS[3:],
                    source="landing/PL01/2024-W02.csv", received=dt.datetime(2024, 1, 15))
    return first, second


def _run(spark, scratch, start):
    first, second = _landings(spark)
    src = os.path.join(scratch, "landing")
    first.write.parquet(os.path.join(src, "f1"))
    first.write.parquet(os.path.join(src, "f1_again"))  # the same file landed twice
    start(f"{src}/*").awaitTermination()
    second.write.parquet(os.path.join(src, "f2"))
    start(f"{src}/*").awaitTermination()
    return first.unionByName(second)


def test_monitor_final_state_equals_batch(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    ck = os.path.join(scratch_dir, "ck")
    raw = _run(spark, scratch_dir, lambda src: monitor.start_monitor(spark, src, log, ck, max_files_per_trigger=1))
    got = monitor.current_monitor(spark, log).select(*monitor.MONITOR_COLUMNS)
    want = monitor.machine_daily_oee(SRC.typed_records(raw))
    assert_rows_match(spark_rows(got), spark_rows(want))
    row = [r for r in got.collect() if r["Machine_ID"] == "M002" and r["record_date"] == dt.date(2024, 1, 1)][0]
    assert row["actual_units"] == 300


def test_monitor_keeps_its_state_on_disk(spark, scratch_dir):
    ck, src = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "landing")
    before = spark.conf.get(monitor.STATE_STORE)
    _landings(spark)[0].write.parquet(src)
    monitor.start_monitor(spark, src, os.path.join(scratch_dir, "log"), ck).awaitTermination()
    with open(os.path.join(ck, "offsets", "0"), encoding="utf-8") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(monitor.STATE_STORE) == before


def test_monitor_keeps_its_state_without_python(spark):
    records = SRC.typed_records(landed(spark, FIVE_ROWS, source="landing/PL01/2024-W01.csv", received=dt.datetime(2024, 1, 8)))
    plan = monitor.latest_versions(records)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
