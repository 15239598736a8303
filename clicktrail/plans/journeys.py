"""Jobs on visits, page flows, retention and referers over a data folder's event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import journeys, reading, related
from ..sources.event_files import scan_event_files
from ..sources.tables import read_event_log, table_path


def hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per hour and page type over landed event files."""
    return journeys.hourly_page_views(scan_event_files(spark, table_path(folder, "event_log")))


def sessionized_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits by a 30-minute inactivity gap, compared with the collector's sessions."""
    return journeys.sessionized_visits(read_event_log(spark, folder))


def page_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between pages within sessions, entries and exits included."""
    return journeys.page_flows(read_event_log(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning visitors by first day and days since."""
    return journeys.visitor_retention(read_event_log(spark, folder))


def referer_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per referring host and landing page of the site that others refer to."""
    return journeys.referer_sources(scan_event_files(spark, table_path(folder, "referred_log")))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each documented class the ten others most often read in the same sessions."""
    return related.related_pages(read_event_log(spark, folder))


def reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, exits and median reading time of each documented class."""
    return reading.reading_times(read_event_log(spark, folder))
