"""Session-level helpers: checkpoint location, size-checked broadcasts, partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side, in rows, that a job broadcasts to every executor
# (a machine row is well under 100 bytes, so this stays within tens of MB).
# Beyond it the join is left to a shuffle (sort-merge or shuffle-hash, with
# adaptive skew handling).
DEFAULT_BROADCAST_ROWS = 500_000

# Rows that one task groups or sorts at a time: some 50 MB at 200 bytes a row.
ROWS_PER_TASK = 250_000
# Fewer rows than this are not worth a task of their own.
LEAST_ROWS_PER_TASK = 10_000
# Rows that one task takes at most before more partitions are made than a shuffle can write without sorting.
MOST_ROWS_PER_TASK = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage write there; it must be on storage every executor
    and the driver can reach. Only when the session names none does the job
    use a folder under the session's warehouse location, the shared place
    where Spark already keeps table data.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder and read them back.

    Cuts the lineage, so a lost executor re-reads finished work instead of
    recomputing it, and every later use sees the very same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when df has at most ``limit`` rows; reads no more than limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def lookup_side(df: DataFrame, fits: bool) -> DataFrame:
    """Broadcast a lookup side whose row count was checked; else leave it to a shuffle join."""
    return F.broadcast(df) if fits else df


def tasks_for(df: DataFrame) -> int:
    """How many partitions deal the rows of ``df`` so that no task has to hold many of them, however many there are.

    Well compressed files give one task millions of rows. Rows that are grouped
    by a nearly unique key are therefore dealt by it first, in partitions of
    ``ROWS_PER_TASK`` or fewer. Up to ``spark.shuffle.sort.bypassMergeThreshold``
    partitions, a task that reads a file writes its rows out as they come; for
    more, it first gathers all of them in memory. So partitions grow up to
    ``MOST_ROWS_PER_TASK`` before there are more than that.
    """
    spark = df.sparkSession
    rows = df.count()
    usual = min(shuffle_partitions(spark), rows // LEAST_ROWS_PER_TASK)
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    small = min(math.ceil(rows / ROWS_PER_TASK), unsorted)
    return max(1, usual, small, math.ceil(rows / MOST_ROWS_PER_TASK))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
