"""Quality flags on raw hits: duplicates, corruption and session openers.

The "first of a group" flags are computed without sorting any group in one
task.  The first hit of each group is found with a minimum over (time, id),
an aggregation that Spark combines map-side, so even a group holding a third
of all hits shrinks to one row per input partition before the shuffle.  The
winners' IDs are then joined back on the unique hit ID, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.urls import url_is_damaged
from ..functions.values import is_negative_integer

DUPLICATE_KEYS = ("party_id", "session_id", "page_view_id", "event_type")
PIXEL_COLUMNS = ("viewport_w", "viewport_h", "screen_w", "screen_h")


# (time, id) packed into one DECIMAL(38,0) that orders like the pair: the id,
# shifted to be non-negative, takes the 20 low decimal digits.  Times must lie
# within +-10**17 ms.  A decimal minimum keeps Spark on hash aggregation with
# map-side combining; a minimum over a struct would force sort aggregation.
_DEC = "decimal(38,0)"
_ID_SPAN = "CAST(100000000000000000000 AS DECIMAL(38,0))"   # 10**20
_ID_SHIFT = "CAST(9223372036854775808 AS DECIMAL(38,0))"    # 2**63


def _pack(ts, hit_id):
    return ts.cast(_DEC) * F.expr(_ID_SPAN) + (hit_id.cast(_DEC) + F.expr(_ID_SHIFT))


def _unpack_id(packed):
    return (F.pmod(packed, F.expr(_ID_SPAN)) - F.expr(_ID_SHIFT)).cast("bigint")


def first_hit_ids(hits: DataFrame, keys: list[str] | tuple[str, ...], id_col: str = "hit_id",
                  ts_col: str = "ts_ms", drop_null_keys: bool = False) -> DataFrame:
    """The ID of the earliest hit (by time, then ID) of every key group.

    Keys compare exactly and nulls group together unless ``drop_null_keys``.
    """
    rows = hits.select(*keys, ts_col, id_col)
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    first = F.min(_pack(F.col(ts_col), F.col(id_col)))
    return rows.groupBy(*keys).agg(first.alias("_first")).select(
        _unpack_id(F.col("_first")).alias(id_col))


def by_hit_id(df: DataFrame, id_col: str = "hit_id") -> DataFrame:
    """Hash-partition on the unique hit ID with the configured partition count.

    Joins on the hit ID then reuse this partitioning, and the per-hit work
    after the join (rules, mapping) keeps every partition: the ID is unique,
    so there is no skew to split, and an explicit count is not merged away
    by adaptive coalescing.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, id_col)


def _mark(hits: DataFrame, firsts: DataFrame, flag: str, id_col: str) -> DataFrame:
    marked = firsts.select(id_col, F.lit(True).alias(flag))
    return hits.join(marked, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_duplicates(hits: DataFrame, keys=DUPLICATE_KEYS, id_col: str = "hit_id",
                    ts_col: str = "ts_ms") -> DataFrame:
    """Add ``detected_duplicate``: true for every hit but the first of its group.

    Groups are (party, session, page view, event type), compared exactly with
    null equal to null.  No hit is removed.
    """
    firsts = first_hit_ids(hits, keys, id_col, ts_col)
    marked = _mark(hits, firsts, "_first_of_group", id_col)
    return marked.withColumn("detected_duplicate", ~F.col("_first_of_group")).drop("_first_of_group")


def flag_first_in_session(hits: DataFrame, session_col: str = "session_id",
                          id_col: str = "hit_id", ts_col: str = "ts_ms") -> DataFrame:
    """Add ``first_in_session``: true for the earliest hit of each non-null session."""
    firsts = first_hit_ids(hits, [session_col], id_col, ts_col, drop_null_keys=True)
    return _mark(hits, firsts, "first_in_session", id_col)


def corruption(url_col: str = "url", pixel_cols=PIXEL_COLUMNS):
    """Column: the hit is damaged (bad URL or a negative pixel size); never null."""
    negative = F.lit(False)
    for c in pixel_cols:
        negative = negative | is_negative_integer(c)
    return F.coalesce(url_is_damaged(url_col), F.lit(False)) | negative


def flag_corruption(hits: DataFrame, url_col: str = "url", pixel_cols=PIXEL_COLUMNS) -> DataFrame:
    """Add ``detected_corruption``; damaged hits are kept."""
    return hits.withColumn("detected_corruption", corruption(url_col, pixel_cols))


def flag_hits(hits: DataFrame, id_col: str = "hit_id", ts_col: str = "ts_ms") -> DataFrame:
    """Add all three flags with one join on the hit ID.

    The group winners and the session openers are unioned and folded per hit
    ID, so the hits are shuffled once for both flags.
    """
    group_first = first_hit_ids(hits, DUPLICATE_KEYS, id_col, ts_col).select(
        id_col, F.lit(True).alias("g"), F.lit(False).alias("s"))
    session_first = first_hit_ids(hits, ["session_id"], id_col, ts_col, True).select(
        id_col, F.lit(False).alias("g"), F.lit(True).alias("s"))
    winners = group_first.unionByName(session_first).groupBy(id_col).agg(
        F.bool_or("g").alias("_group_first"), F.bool_or("s").alias("_session_first"))
    joined = by_hit_id(hits, id_col).join(by_hit_id(winners, id_col), id_col, "left")
    return (joined
            .withColumn("detected_duplicate", ~F.coalesce(F.col("_group_first"), F.lit(False)))
            .withColumn("first_in_session", F.coalesce(F.col("_session_first"), F.lit(False)))
            .withColumn("detected_corruption", corruption())
            .drop("_group_first", "_session_first"))
