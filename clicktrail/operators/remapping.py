"""Bringing stored events up to the current page and user-agent rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..schema import EVENT_COLUMNS
from .pages import classify_pages, load_page_rules
from .user_agents import EVENT_FIELD_NAMES, enrich_user_agent

_DERIVED = {"pageType": "page_type", "javaPackage": "java_package", "javaType": "java_type"} | {
    field: f"ua_{attribute}" for attribute, field in EVENT_FIELD_NAMES.items()}


def remap_events(events: DataFrame, ua_rules: DataFrame, page_rules: DataFrame) -> DataFrame:
    """Events with their twelve rule-based fields derived anew from ``location`` and
    ``userAgentString``, also where no rule matches any more.

    The other fields, quality flags included, stay as stored.  Rows are neither
    shuffled nor dropped.
    """
    enriched = enrich_user_agent(events.select(*EVENT_COLUMNS), ua_rules, ua_col="userAgentString")
    classified = classify_pages(enriched, load_page_rules(page_rules), url_col="location")
    return classified.select(*[F.col(_DERIVED.get(c, c)).alias(c) for c in EVENT_COLUMNS])
