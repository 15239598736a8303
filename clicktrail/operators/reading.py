"""How long readers stay on the pages of documented classes.

A long session never sits in one task: its page views are ordered within short
stretches of time, and only one row for each stretch takes part in what spans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import floor_div
from ..schema import EVENT_COLUMNS
from .journeys import HOUR_MS


def page_reading_times(events: DataFrame, stretch_ms: int = HOUR_MS) -> DataFrame:
    """(javaPackage, javaType, reading_ms) of every page view with a session.

    A page is read until the session's next page view at a later time, of any page.
    The last ones of a session have no reading time.  Repeated rows and flagged
    duplicates don't count.
    """
    views = (events.where("eventType = 'pageView' AND NOT detectedDuplicate AND sessionId IS NOT NULL")
             .select(*EVENT_COLUMNS).distinct()
             .select("sessionId", floor_div("timestamp", stretch_ms).alias("stretch"), "timestamp",
                     "javaPackage", "javaType"))
    # Latest first, so that the frame of all later views only ever grows.
    later = (Window.partitionBy("sessionId", "stretch").orderBy(F.col("timestamp").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    following = (views.groupBy("sessionId", "stretch").agg(F.min("timestamp").alias("first"))
                 .select("sessionId", "stretch", F.lead("first").over(
                     Window.partitionBy("sessionId").orderBy("stretch")).alias("next_stretch")))
    return (views.withColumn("next", F.min("timestamp").over(later)).join(following, ["sessionId", "stretch"])
            .select("javaPackage", "javaType",
                    (F.coalesce("next", "next_stretch") - F.col("timestamp")).alias("reading_ms")))


def exact_medians(rows: DataFrame, keys: list[str], value: str, bucket_size: int = 1 << 16) -> DataFrame:
    """The keys and the exact ``median`` of an integer column; keys and values aren't null.

    Values are counted in buckets, and only the one or two buckets that hold the
    middle values are counted value by value, so no task keeps all values of a group.
    """
    placed = rows.select(*keys, F.col(value).alias("value"), floor_div(value, bucket_size).alias("bucket"))
    upwards = Window.partitionBy(*keys).orderBy("bucket")
    # Ranks count from 0; for an odd number the middle values are the same one.
    middle = (placed.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
              .withColumn("below", F.sum("n").over(upwards) - F.col("n"))
              .withColumn("low", F.floor((F.col("total") - 1) / 2)).withColumn("high", F.floor(F.col("total") / 2))
              .where("below <= high AND below + n > low").drop("n", "total"))
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("value")
    counted = (placed.join(middle, [*keys, "bucket"]).groupBy(*keys, "bucket", "below", "low", "high", "value")
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("end", F.col("below") + F.sum("n").over(in_bucket)))

    def at(rank):
        return F.max(F.when((F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("n")), F.col("value")))
    return counted.groupBy(*keys).agg(((at("low") + at("high")) / 2).alias("median"))


def reading_times(events: DataFrame) -> DataFrame:
    """Page views, exits and median reading time of each documented class."""
    read = page_reading_times(events).where("javaPackage IS NOT NULL AND javaType IS NOT NULL")
    keys = ["javaPackage", "javaType"]
    totals = read.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"),
                                     F.count_if(F.col("reading_ms").isNull()).alias("exits"))
    medians = exact_medians(read.where("reading_ms IS NOT NULL"), keys, "reading_ms")
    return totals.join(medians, keys, "left").select(
        F.col("javaPackage").alias("java_package"), F.col("javaType").alias("java_type"),
        "views", "exits", F.col("median").alias("median_ms"))
