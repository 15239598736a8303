"""Ingest: raw hits to complete 28-field event records.

One pass maps the raw values, derives the three quality flags (one shuffle
join on the hit ID), enriches the user agent and classifies the page (both
narrow CASE chains in generated code).  Hits lacking a required value are
quarantined with their ID and a reason; accepted events are written as the
event table without the hit ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.mapping import mapped_columns, reject_reason
from ..operators.pages import classify_pages, load_page_rules
from ..operators.quality import flag_hits
from ..operators.rules import first_match_index
from ..operators.user_agents import EVENT_FIELD_NAMES, load_ua_rules, user_agent_columns
from ..schema import EVENT_COLUMNS, EVENT_FIELDS
from ..sources.tables import read_table

# The raw hit as the collector sends it.
HIT_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("remote_host", T.StringType()),
    T.StructField("party_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_view_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("viewport_w", T.StringType()),
    T.StructField("viewport_h", T.StringType()),
    T.StructField("screen_w", T.StringType()),
    T.StructField("screen_h", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])


def read_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hits of a data folder, read with the declared hit schema."""
    return spark.read.schema(HIT_SCHEMA).parquet(f"{folder.rstrip('/')}/hits.parquet")


def ingest(hits: DataFrame, ua_rules: DataFrame, page_rules: DataFrame) -> DataFrame:
    """Every hit as a 28-field event plus ``hit_id`` and ``reject_reason``."""
    return map_flagged_hits(flag_hits(hits), load_ua_rules(ua_rules), load_page_rules(page_rules))


def map_flagged_hits(flagged: DataFrame, ua_rules: list[dict], page_rules) -> DataFrame:
    """Hits that already carry the three flags, as events with
    ``hit_id`` and ``reject_reason`` (user agent and page added here)."""
    index = first_match_index(F.col("user_agent"), [r["pattern"] for r in ua_rules])
    staged = flagged.withColumn("_ua_rule", index)
    ua_cols = user_agent_columns(F.col("user_agent"), F.col("_ua_rule"), ua_rules)
    enriched = staged.select("*", *[c.alias("_ua_" + k) for k, c in ua_cols.items()])
    classified = classify_pages(enriched, page_rules)
    cols = dict(mapped_columns())
    cols["detectedDuplicate"] = F.col("detected_duplicate")
    cols["detectedCorruption"] = F.col("detected_corruption")
    cols["firstInSession"] = F.col("first_in_session")
    for attr, field in EVENT_FIELD_NAMES.items():
        cols[field] = F.col("_ua_" + attr)
    cols["pageType"] = F.col("page_type")
    cols["javaPackage"] = F.col("java_package")
    cols["javaType"] = F.col("java_type")
    return classified.select(
        "hit_id",
        *[cols[name].cast(kind).alias(name) for name, kind, _ in EVENT_FIELDS],
        reject_reason().alias("reject_reason"))


def accepted(ingested: DataFrame) -> DataFrame:
    """Accepted events: hit ID and the 28 record fields."""
    return ingested.where(F.col("reject_reason").isNull()).select("hit_id", *EVENT_COLUMNS)


def rejected(ingested: DataFrame) -> DataFrame:
    """Quarantined hits: hit ID and reason."""
    return ingested.where(F.col("reject_reason").isNotNull()).select(
        "hit_id", F.col("reject_reason").alias("reason"))


def ingest_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of the folder's raw hits, keyed by hit ID."""
    return accepted(ingest(read_hits(spark, folder), read_table(spark, folder, "ua_rules"),
                           read_table(spark, folder, "page_rules")))


def run_ingest(spark: SparkSession, folder: str, events_out: str, rejects_out: str,
               fmt: str = "parquet") -> None:
    """Ingest the folder's hits: write the event table and the quarantine.

    The ingested rows are written once to a staging table beside the event
    table (this also cuts the lineage), then split, so hits are read and
    flagged a single time for both outputs.
    """
    staged_path = events_out.rstrip("/") + "_staged"
    ingest(read_hits(spark, folder), read_table(spark, folder, "ua_rules"),
           read_table(spark, folder, "page_rules")).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    accepted(staged).drop("hit_id").write.mode("overwrite").format(_format(fmt)).save(events_out)
    rejected(staged).write.mode("overwrite").parquet(rejects_out)


def _format(fmt: str) -> str:
    from ..sources.event_files import file_format
    return file_format(fmt)
