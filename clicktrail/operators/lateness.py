"""Late arrivals: rows whose event time trails what was already seen.

Arrival order is (arrival time, ID).  A row is late when its event time is
more than the allowed lateness below the largest event time among the rows
that arrived before it.  The running maximum is computed per arrival-time
bucket plus the maximum of all earlier buckets, so no step orders all rows
in one task; only one row per bucket is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

MINUTE_US = 60_000_000


def late_rows(rows: DataFrame, allowed_lateness_ms: int = 600_000, arrival_col: str = "msg_ts",
              id_col: str = "msg_id", event_ms_col: str = "timestamp",
              bucket_us: int = MINUTE_US) -> DataFrame:
    """Rows arriving late: their columns plus ``lateness_ms``."""
    staged = rows.withColumn("_bucket", F.floor(F.unix_micros(F.col(arrival_col)) / bucket_us)
                             .cast("bigint"))
    earlier_buckets = (staged.groupBy("_bucket").agg(F.max(event_ms_col).alias("_bmax"))
                       .select("_bucket", F.max("_bmax").over(
                           Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
                           .alias("_before_bucket")))
    within = F.max(event_ms_col).over(
        Window.partitionBy("_bucket").orderBy(arrival_col, id_col)
        .rowsBetween(Window.unboundedPreceding, -1))
    seen = (staged.join(earlier_buckets, "_bucket")
            .withColumn("_seen", F.greatest(within, F.col("_before_bucket"))))
    lateness = F.col("_seen") - F.col(event_ms_col)
    return (seen.where(lateness > allowed_lateness_ms)
            .withColumn("lateness_ms", lateness.cast("bigint"))
            .drop("_bucket", "_before_bucket", "_seen"))
