"""Mapping raw hits onto the event record.

Each raw request value lands on its record field; absent values take the
field's default (null, or ``"unknown"`` for the event type).  A hit lacking a
required value cannot become an event: it is kept aside as a reject with the
name of the missing field.  Nothing is normalized: IDs, URLs and event types
keep their case and white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.values import parse_int
from ..schema import DEFAULT_EVENT_TYPE

# Record field -> raw hit column copied unchanged.
COPIED_FIELDS = {
    "timestamp": "ts_ms",
    "remoteHost": "remote_host",
    "referer": "referer",
    "location": "url",
    "partyId": "party_id",
    "sessionId": "session_id",
    "pageViewId": "page_view_id",
    "userAgentString": "user_agent",
}
# Record field -> raw hit column holding pixel text.
PIXEL_FIELDS = {
    "viewportPixelWidth": "viewport_w",
    "viewportPixelHeight": "viewport_h",
    "screenPixelWidth": "screen_w",
    "screenPixelHeight": "screen_h",
}
# Required record fields that come straight from a raw value, in record order.
REQUIRED_FROM_HIT = ["timestamp", "remoteHost"]

MAPPED_ORDER = ["timestamp", "remoteHost", "referer", "location", "viewportPixelWidth",
                "viewportPixelHeight", "screenPixelWidth", "screenPixelHeight", "partyId",
                "sessionId", "pageViewId", "eventType", "userAgentString"]


def mapped_columns() -> dict[str, Column]:
    """Record field expressions over a raw hit."""
    cols: dict[str, Column] = {}
    for field, raw in COPIED_FIELDS.items():
        cols[field] = F.col(raw)
    cols["timestamp"] = F.col("ts_ms").cast("bigint")
    for field, raw in PIXEL_FIELDS.items():
        cols[field] = parse_int(raw)
    cols["eventType"] = F.coalesce(F.col("event_type"), F.lit(DEFAULT_EVENT_TYPE))
    return {k: cols[k] for k in MAPPED_ORDER}


def reject_reason() -> Column:
    """Why a hit cannot become an event, or null when it can."""
    chain = None
    for field in REQUIRED_FROM_HIT:
        missing = F.col(COPIED_FIELDS[field]).isNull()
        msg = F.lit(f"missing {field}")
        chain = F.when(missing, msg) if chain is None else chain.when(missing, msg)
    return chain


def map_hits(hits: DataFrame, id_col: str = "hit_id") -> DataFrame:
    """Hit ID, the 13 mapped record fields and ``reject_reason``."""
    return hits.select(id_col, *[c.alias(k) for k, c in mapped_columns().items()],
                       reject_reason().alias("reject_reason"))


def map_event_fields(hits: DataFrame, id_col: str = "hit_id") -> DataFrame:
    """Mapped record fields of the hits that can become events."""
    return map_hits(hits, id_col).where(F.col("reject_reason").isNull()).drop("reject_reason")


def mapping_rejects(hits: DataFrame, id_col: str = "hit_id") -> DataFrame:
    """Hits that cannot become events: hit ID and the reason."""
    return hits.select(id_col, reject_reason().alias("reason")).where(F.col("reason").isNotNull())
