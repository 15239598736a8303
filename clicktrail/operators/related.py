"""Documented classes that are read in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .windows import rank_top_k


def related_pages(events: DataFrame, k: int = 10, chunk_pages: int = 200) -> DataFrame:
    """For each class the ``k`` other classes that most sessions read along with it.

    A session with more than about ``chunk_pages`` pages is split into chunks of its
    pages, and each two of its chunks are paired on their own, so that the pairs of
    one very long session spread over many tasks.  Every pair counts.
    """
    views = events.where("eventType = 'pageView' AND sessionId IS NOT NULL"
                         " AND javaPackage IS NOT NULL AND javaType IS NOT NULL")
    pages = views.select("sessionId", F.struct("javaPackage", "javaType").alias("page")).distinct()
    sizes = pages.groupBy("sessionId").agg(F.ceil(F.count(F.lit(1)) / chunk_pages).alias("chunks"))
    placed = pages.join(sizes.where("chunks > 1"), "sessionId", "left").select(
        "sessionId", "page", F.coalesce("chunks", F.lit(1)).alias("chunks"),
        F.coalesce(F.pmod(F.xxhash64("page"), F.col("chunks")), F.lit(0)).alias("chunk"))
    one = placed.select("sessionId", "page", F.col("chunk").alias("low"),
                        F.explode(F.sequence("chunk", F.col("chunks") - 1)).alias("high"))
    other = placed.select("sessionId", F.col("page").alias("other"), F.col("chunk").alias("high"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "chunk")).alias("low"))
    together = (one.join(other, ["sessionId", "low", "high"])
                .where("low < high OR page < other")
                .groupBy(F.least("page", "other").alias("a"), F.greatest("page", "other").alias("b"))
                .agg(F.count(F.lit(1)).alias("sessions")))
    both_ways = together.select("sessions", F.explode(F.array(
        F.struct(F.col("a").alias("page"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("page"), F.col("a").alias("related")))).alias("pair")).select("sessions", "pair.*")
    return rank_top_k(both_ways, ["page"], "sessions", "related", k).select(
        F.col("page.javaPackage").alias("java_package"), F.col("page.javaType").alias("java_type"), "rank",
        F.col("related.javaPackage").alias("related_package"),
        F.col("related.javaType").alias("related_type"), "sessions")
