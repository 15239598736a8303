"""How visitors come, move and return: visits, page flows, retention, referers.

Ordered work never puts a visitor's or session's whole history in one task.
Rows are first combined, or ordered, within short stretches of time; only one
row for each stretch takes part in what spans them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import floor_div, millis_to_timestamp, utc_day
from ..functions.values import identity_hashes
from ..schema import EVENT_COLUMNS

HOUR_MS = 60 * 60 * 1000
VISIT_GAP_MS = 30 * 60 * 1000


def hourly_page_views(events: DataFrame) -> DataFrame:
    """Page views per UTC hour in which they happened and page type (null is its own type)."""
    hour = millis_to_timestamp(floor_div("timestamp", HOUR_MS) * HOUR_MS)
    return (events.where("eventType = 'pageView'")
            .groupBy(hour.alias("hour"), F.col("pageType").alias("page_type"))
            .agg(F.count(F.lit(1)).alias("views")))


def sessionized_visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits rebuilt from each visitor's event times, compared with the recorded sessions.

    More than ``gap_ms`` without an event ends a visit.  ``same_as_session`` holds
    if the visit's events have one session, which no other visit shares.  Events
    without a visitor are left out.
    """
    # All events of a visitor within one stretch of gap_ms belong to the same visit.
    combined = (events.where("partyId IS NOT NULL")
                .groupBy("partyId", floor_div("timestamp", gap_ms).alias("stretch"), "sessionId")
                .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                     F.count(F.lit(1)).alias("events")))
    in_time = Window.partitionBy("partyId").orderBy("stretch")
    stretches = (combined.groupBy("partyId", "stretch").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
                 .withColumn("before", F.lag("end").over(in_time)))
    opens = F.col("before").isNull() | (F.col("begin") - F.col("before") > gap_ms)
    placed = stretches.select("partyId", "stretch", F.last(F.when(opens, F.col("begin")), ignorenulls=True)
                              .over(in_time).alias("visit_start"))
    parts = (combined.join(placed, ["partyId", "stretch"]).groupBy("partyId", "visit_start", "sessionId")
             .agg(F.max("last").alias("last"), F.sum("events").alias("events")))
    visits_of_session = parts.where("sessionId IS NOT NULL").groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("visits"))
    return (parts.join(visits_of_session, "sessionId", "left")
            .groupBy(F.col("partyId").alias("party_id"), "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("events").alias("events"),
                 F.count("sessionId").alias("sessions"), F.max("visits").alias("visits"))
            .select("party_id", "visit_start", "visit_end", "events", "sessions",
                    ((F.col("sessions") == 1) & (F.col("visits") == 1)).alias("same_as_session")))


def page_flows(events: DataFrame, stretch_ms: int = HOUR_MS) -> DataFrame:
    """Moves from page to page within sessions; null stands for outside the session.

    Repeated rows and flagged duplicates don't count.  Views at the same time are
    ordered by location.  Repeated rows are told by 128-bit hashes, so that whole rows
    needn't be moved.
    """
    views = (events.where("eventType = 'pageView' AND NOT detectedDuplicate "
                          "AND sessionId IS NOT NULL AND location IS NOT NULL")
             .select("sessionId", "timestamp", "location", F.array(*identity_hashes(*EVENT_COLUMNS)).alias("row")).distinct()
             .select("sessionId", floor_div("timestamp", stretch_ms).alias("stretch"), "timestamp", "location"))
    in_stretch = Window.partitionBy("sessionId", "stretch").orderBy("timestamp", "location")
    within = views.select(F.lag("location").over(in_stretch).alias("from_page"),
                          F.col("location").alias("to_page")).where("from_page IS NOT NULL")
    view = F.struct("timestamp", "location")
    ends = views.groupBy("sessionId", "stretch").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    in_time = Window.partitionBy("sessionId").orderBy("stretch")
    between = ends.select(F.lag("last.location").over(in_time).alias("from_page"),
                          F.col("first.location").alias("to_page"), F.col("last.location").alias("last_page"),
                          F.lead("stretch").over(in_time).isNull().alias("leaves"))
    entered = F.struct("from_page", "to_page")
    left = F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    across = between.select(F.inline(F.when(F.col("leaves"), F.array(entered, left)).otherwise(F.array(entered))))
    return within.unionByName(across).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Visitors by the UTC day on which they were first seen and the days until they were seen again."""
    days = events.where("partyId IS NOT NULL").select("partyId", utc_day("timestamp").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("partyId"))
    return (days.select(first.alias("first_day"), "day")
            .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("visitors")))


def url_authority_host(url: Column) -> Column:
    """The host of a URL in lower case, without user name and port; null if it has none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.lower(host), F.lit(""))


def referer_sources(events: DataFrame) -> DataFrame:
    """Sessions per referring host and landing page, from the events that open them."""
    return (events.where("firstInSession AND sessionId IS NOT NULL")
            .groupBy(url_authority_host(F.col("referer")).alias("referer_host"),
                     F.col("location").alias("landing_page"))
            .agg(F.count_distinct("sessionId").alias("visits")))
