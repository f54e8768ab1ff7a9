"""Equipment-effectiveness (OEE) analytics on Spark.

Reads landed per-shift machine records, profiles them, builds and validates
a star schema, and computes availability, performance, quality and OEE with
trends, rankings, downtime breakdowns and plant benchmarks, all as ordinary
Spark DataFrame jobs.
"""

__version__ = "0.1.0"
