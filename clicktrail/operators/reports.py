"""Daily and dimensional reports over the event log.

All are single hash aggregations (with map-side partial aggregation), and
exact distinct counts are planned by Spark as a two-level aggregation keyed
first by (group, value), so a visitor or page with a large share of rows is
combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.times import utc_day




def select_fields(events: DataFrame, *names: str) -> DataFrame:
    """Project named fields (default: session, location and time)."""
    return events.select(*(names or ("sessionId", "location", "timestamp")))


def drop_null_values(events: DataFrame, col: str = "sessionId",
                     alias: str = "session_id") -> DataFrame:
    """The values of ``col`` of rows that have one; empty strings stay."""
    return events.where(F.col(col).isNotNull()).select(F.col(col).alias(alias))


def drop_flagged_duplicates(events: DataFrame) -> DataFrame:
    """Drop events flagged as duplicates; corrupt events and unflagged
    repeats all stay (this is not ``dropDuplicates``)."""
    return events.where(~F.col("detectedDuplicate"))


def live_locations(events: DataFrame) -> DataFrame:
    """Time and URL of every event with a URL, repeats included."""
    return events.where(F.col("location").isNotNull()).select("timestamp", "location")


def page_type_counts(events: DataFrame) -> DataFrame:
    """Events per UTC day and recorded page type (null is its own type)."""
    return (events.groupBy(utc_day("timestamp").alias("day"), F.col("pageType").alias("page_type"))
            .agg(F.count(F.lit(1)).alias("events")))


def java_package_views(events: DataFrame, view_type: str = "pageView") -> DataFrame:
    """Page views per documented (package, type), flagged duplicates excluded."""
    views = events.where((F.col("eventType") == view_type) & F.col("javaPackage").isNotNull()
                         & ~F.col("detectedDuplicate"))
    return (views.groupBy(F.col("javaPackage").alias("java_package"),
                          F.col("javaType").alias("java_type"))
            .agg(F.count(F.lit(1)).alias("views")))


def landing_pages(events: DataFrame) -> DataFrame:
    """How often each URL opens a session."""
    return (events.where(F.col("firstInSession") & F.col("location").isNotNull())
            .groupBy("location").agg(F.count(F.lit(1)).alias("sessions")))


def user_agent_breakdown(events: DataFrame) -> DataFrame:
    """Events and distinct visitors per browser family and device category."""
    return (events.groupBy(F.col("userAgentFamily").alias("family"),
                           F.col("userAgentDeviceCategory").alias("device_category"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("partyId").alias("visitors")))


def daily_active_users(events: DataFrame, visitor_col: str = "partyId",
                       ts_col: str = "timestamp") -> DataFrame:
    """Exact distinct visitors per UTC day."""
    return (events.where(F.col(visitor_col).isNotNull())
            .groupBy(utc_day(ts_col).alias("day"))
            .agg(F.count_distinct(visitor_col).alias("active_users")))


def event_quality_summary(events: DataFrame) -> DataFrame:
    """Per UTC day: events, flagged duplicates, corrupt events, events without a session."""
    return (events.groupBy(utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("detectedDuplicate")).alias("duplicates"),
                 F.count_if(F.col("detectedCorruption")).alias("corrupt"),
                 F.count_if(F.col("sessionId").isNull()).alias("no_session")))


def sessions_per_party(events: DataFrame) -> DataFrame:
    """Per visitor: distinct sessions and all events."""
    return (events.where(F.col("partyId").isNotNull())
            .groupBy(F.col("partyId").alias("party_id"))
            .agg(F.count_distinct("sessionId").alias("sessions"),
                 F.count(F.lit(1)).alias("events")))
