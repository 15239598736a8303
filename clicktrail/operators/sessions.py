"""Session analytics over the event log.

Every operator takes a DataFrame with at least the columns it names and
returns a lazy DataFrame.  Counting is a hash aggregation with map-side
partial aggregation, so a session holding a large share of all rows is
collapsed to one row per input partition before any shuffle.  Top-k choices
use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k plus
a final merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import format_epoch_millis


def count_events(events: DataFrame) -> DataFrame:
    """One row: the number of events, flagged and repeated ones included."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def session_counts(events: DataFrame, include_null: bool = False,
                   session_col: str = "sessionId") -> DataFrame:
    """Events per session; rows without a session are dropped unless
    ``include_null`` makes them one more group with a null ID."""
    rows = events.select(F.col(session_col).alias("session_id"))
    if not include_null:
        rows = rows.where(F.col("session_id").isNotNull())
    return rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))


def _by_count_then_id(count_col: str = "events", id_col: str = "session_id"):
    # Most events first; ties to the smallest ID (code-point order), null last.
    return [F.col(count_col).desc(), F.col(id_col).asc_nulls_last()]


def busiest_session(events: DataFrame, include_null: bool = False,
                    session_col: str = "sessionId") -> DataFrame:
    """The session with the most events, and its count (at most one row).

    "Busiest" means most events, never longest duration.  Ties go to the
    smallest session ID; with ``include_null`` the null group can win, but a
    non-null session beats it on equal counts.
    """
    return (session_counts(events, include_null, session_col)
            .orderBy(*_by_count_then_id()).limit(1))


def top_sessions(events: DataFrame, k: int = 10, session_col: str = "sessionId") -> DataFrame:
    """The ``k`` sessions with the most events, ranked 1..k without shared ranks."""
    top = session_counts(events, False, session_col).orderBy(*_by_count_then_id()).limit(k)
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(*_by_count_then_id())).cast("int")
    return top.select(rank.alias("rank"), "session_id", "events")


def filter_session(events: DataFrame, session_id: str | None,
                   session_col: str = "sessionId") -> DataFrame:
    """All events of one session; ``None`` selects the events without a session."""
    return events.where(F.col(session_col).eqNullSafe(F.lit(session_id)))


def busiest_session_events(events: DataFrame, include_null: bool = False,
                           session_col: str = "sessionId") -> DataFrame:
    """Every event of the busiest session (a null-safe broadcast semi join).

    The broadcast side is the one-row result of :func:`busiest_session`.
    """
    top = busiest_session(events, include_null, session_col).select("session_id")
    cond = F.col(session_col).eqNullSafe(F.col("session_id"))
    return events.join(F.broadcast(top), cond, "left_semi")


def _event_order(ts_col: str, loc_col: str):
    # Time first, then location ascending with nulls last.
    return [F.col(ts_col).asc(), F.col(loc_col).asc_nulls_last()]


def first_events(events: DataFrame, n: int = 10, include_null: bool = False,
                 session_col: str = "sessionId", ts_col: str = "timestamp",
                 loc_col: str = "location") -> DataFrame:
    """The first ``n`` events of the busiest session: position, location, time.

    Even a session holding a third of all rows costs only a per-partition
    top-n: its events are never gathered into one task.
    """
    order = _event_order(ts_col, loc_col)
    firsts = (busiest_session_events(events, include_null, session_col)
              .select(ts_col, loc_col).orderBy(*order).limit(n))
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return firsts.select(position.alias("position"), F.col(loc_col).alias("location"),
                         F.col(ts_col).alias("timestamp"))


def first_events_per_session(events: DataFrame, n: int = 10, session_col: str = "sessionId",
                             ts_col: str = "timestamp", loc_col: str = "location") -> DataFrame:
    """The first ``n`` events of every non-null session.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a huge session sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(session_col).orderBy(*_event_order(ts_col, loc_col))
    return (events.where(F.col(session_col).isNotNull())
            .select(session_col, ts_col, loc_col, F.row_number().over(w).alias("position"))
            .where(F.col("position") <= n)
            .select(F.col(session_col).alias("session_id"),
                    F.col("position").cast("int").alias("position"),
                    F.col(loc_col).alias("location"), F.col(ts_col).alias("timestamp")))


def sample_event(events: DataFrame) -> DataFrame:
    """One whole event, any one, or no rows when the log is empty."""
    return events.limit(1)


def format_result_lines(first: DataFrame) -> DataFrame:
    """Report lines ``time: location`` for first events, ``N/A`` for no location."""
    line = F.concat(format_epoch_millis("timestamp"), F.lit(": "),
                    F.coalesce(F.col("location"), F.lit("N/A")))
    return first.select("position", line.alias("line"))


class SessionOverview(NamedTuple):
    """A session report, and one whole event of the log to show what its rows hold."""

    report: DataFrame
    sample: DataFrame


def session_overview(events: DataFrame, n: int = 10, include_null: bool = False) -> SessionOverview:
    """The session report with a sample event, which is read from the log's first file only."""
    return SessionOverview(session_report(events, n, include_null), sample_event(events))


def session_report(events: DataFrame, n: int = 10, include_null: bool = False,
                   session_col: str = "sessionId", ts_col: str = "timestamp",
                   loc_col: str = "location") -> DataFrame:
    """Total events, the busiest session, its count and its first ``n`` events.

    One row per reported event.  With no session to report, one row carries
    the total and nulls elsewhere.  The total and the busiest session come from the
    same counts, so the log is scanned twice: to count, and for the session's events.
    The total (one row) is joined to at most ``n`` rows on a constant key, a bounded
    broadcast join.
    """
    counts = session_counts(events, include_null=True, session_col=session_col)
    total = counts.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total_events")).withColumn("_k", F.lit(1))
    # A filter before the choice would make the two uses of the counts differ.
    first_choice = [] if include_null else [F.col("session_id").isNull()]
    top = counts.orderBy(*first_choice, *_by_count_then_id()).limit(1)
    if not include_null:
        top = top.where(F.col("session_id").isNotNull())
    order = _event_order(ts_col, loc_col)
    members = events.join(F.broadcast(top), F.col(session_col).eqNullSafe(F.col("session_id")),
                          "inner")
    firsts = (members.select("session_id", F.col("events").alias("session_events"),
                             ts_col, loc_col)
              .orderBy(*order).limit(n))
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    numbered = firsts.select(
        F.lit(1).alias("_k"), "session_id", "session_events", position.alias("position"),
        F.col(ts_col).alias("timestamp"), F.col(loc_col).alias("location"))
    joined = total.join(F.broadcast(numbered), "_k", "left")
    return joined.select(
        "total_events", "session_id", "session_events", "position",
        format_epoch_millis("timestamp").alias("event_time"), "timestamp", "location")
