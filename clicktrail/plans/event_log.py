"""Jobs over the landed event log of a data folder.

Each function reads ``event_log`` from ``folder`` (a table of the 28-field
record) and returns the lazy result DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ..functions.times import format_epoch_millis
from ..operators import approx, reports, sessions, windows
from ..operators.pseudonyms import hide_identities
from ..operators.remapping import remap_events
from ..session import new_work_folder
from ..sources.event_files import scan_event_files
from ..sources.tables import read_event_log, read_table, table_path


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_log(spark, folder)


def count_events(spark, folder):
    return sessions.count_events(_events(spark, folder))


def session_counts(spark, folder):
    return sessions.session_counts(_events(spark, folder))


def session_counts_with_null(spark, folder):
    return sessions.session_counts(_events(spark, folder), include_null=True)


def busiest_session(spark, folder):
    return sessions.busiest_session(_events(spark, folder))


def busiest_session_events(spark, folder):
    return sessions.busiest_session_events(_events(spark, folder))


def first_events(spark, folder):
    return sessions.first_events(_events(spark, folder))


def first_events_per_session(spark, folder):
    return sessions.first_events_per_session(_events(spark, folder))


def top_sessions(spark, folder):
    return sessions.top_sessions(_events(spark, folder))


def sample_event(spark, folder):
    return sessions.sample_event(_events(spark, folder))


def filter_busiest_session(spark, folder):
    """All events of the busiest session, selected by an explicit session ID.

    The ID is a parameter of :func:`sessions.filter_session`; here it is
    taken from the busiest-session result (one row), as a report would.
    """
    events = _events(spark, folder)
    top = sessions.busiest_session(events).collect()
    sid = top[0]["session_id"] if top else None
    if not top:
        return events.limit(0)
    return sessions.filter_session(events, sid)


def format_result_lines(spark, folder):
    return sessions.format_result_lines(sessions.first_events(_events(spark, folder)))


def session_overview(spark, folder, include_null: bool = False) -> sessions.SessionOverview:
    """The session report over event files landed in the folder, and a sample event."""
    events = scan_event_files(spark, table_path(folder, "event_log"))
    return sessions.session_overview(events, include_null=include_null)


def session_report(spark, folder):
    """The session report over event files landed in the folder."""
    return session_overview(spark, folder).report


def session_report_with_null(spark, folder):
    """The session report in which events without a session count as one more session."""
    return session_overview(spark, folder, include_null=True).report


def remap_event_log(spark, folder, out: str | None = None):
    """The event log brought up to the current page and user-agent rules, as a new table at ``out``.

    The landed files stay as they are.
    """
    out = out or f"{new_work_folder(spark, 'remapped')}/events"
    remap_events(_events(spark, folder), read_table(spark, folder, "ua_rules"),
                 read_table(spark, folder, "page_rules")).write.parquet(out)
    return spark.read.parquet(out)


def shareable_event_log(spark, folder, secret: bytes | None = None, out: str | None = None):
    """A copy of the event log without visitors' identities, written as a new table at ``out``.

    Copies that are to be joined with each other need the same ``secret``; without
    one, a random secret is used once.
    """
    out = out or f"{new_work_folder(spark, 'shareable')}/events"
    hide_identities(_events(spark, folder), secret or secrets.token_bytes(32)).write.parquet(out)
    return spark.read.parquet(out)


def format_event_time(spark, folder):
    return _events(spark, folder).select(
        "timestamp", format_epoch_millis("timestamp").alias("event_time"))


def select_fields(spark, folder):
    return reports.select_fields(_events(spark, folder))


def drop_null_values(spark, folder):
    return reports.drop_null_values(_events(spark, folder))


def drop_flagged_duplicates(spark, folder):
    return reports.drop_flagged_duplicates(_events(spark, folder))


def live_locations(spark, folder):
    return reports.live_locations(_events(spark, folder))


def page_type_counts(spark, folder):
    return reports.page_type_counts(_events(spark, folder))


def java_package_views(spark, folder):
    return reports.java_package_views(_events(spark, folder))


def landing_pages(spark, folder):
    return reports.landing_pages(_events(spark, folder))


def user_agent_breakdown(spark, folder):
    return reports.user_agent_breakdown(_events(spark, folder))


def daily_active_users(spark, folder):
    return reports.daily_active_users(_events(spark, folder))


def event_quality_summary(spark, folder):
    return reports.event_quality_summary(_events(spark, folder))


def sessions_per_party(spark, folder):
    return reports.sessions_per_party(_events(spark, folder))


def sliding_counts(spark, folder):
    """Views per URL over one-minute windows sliding every 15 seconds."""
    return windows.sliding_counts(_events(spark, folder))


def active_users(spark, folder):
    """Exact distinct visitors over 30 minutes, every 5 seconds."""
    return windows.active_users(_events(spark, folder))


def trending_pages(spark, folder):
    """Top five URLs over 1, 5 and 15 minutes, every 15 seconds."""
    return windows.trending(_events(spark, folder))


def top_pages(spark, folder):
    """Top five URLs of each quarter-hour."""
    return windows.top_per_tumbling_window(_events(spark, folder))


def scan_events(spark, folder):
    """The event log files read as the 28-field record."""
    return scan_event_files(spark, table_path(folder, "event_log"))


def approx_daily_active_users(spark, folder):
    """Estimated distinct visitors per day (HLL sketches)."""
    return approx.approx_daily_active_users(_events(spark, folder))


def approx_active_users(spark, folder):
    """Estimated distinct visitors over 30 minutes every 5 seconds."""
    return approx.approx_active_users(_events(spark, folder))


def approx_trending_pages(spark, folder):
    """Estimated top five URLs over 1, 5 and 15 minutes every 15 seconds."""
    return approx.approx_trending(_events(spark, folder))
