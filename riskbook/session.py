"""Session settings the jobs are written for.

The library never creates a session itself; callers build one, and may
start from :func:`recommended_conf`.
"""

from __future__ import annotations


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for the loan jobs.

    * UTC session time: submission dates and landing dates are UTC calendar
      dates, and wall-clock timestamps are read as UTC.
    * Adaptive execution: shuffle partitions are coalesced after each stage and
      skewed join partitions are split, which covers a hot landing file in
      the incremental ingest's anti join.
    * Arrow for the one vectorised UDF (serving-key folding).
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
