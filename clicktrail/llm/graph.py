"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder.

    Unlike a checkpoint, it forgets what the optimiser knows of its columns, which
    would multiply from round to round.
    """
    path = new_work_folder(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df``, stored, to be joined by broadcast if it has at most ``most_rows``.

    For narrow tables of numbers, so that this bounds the bytes; larger ones are
    joined by a shuffle.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def join_to_least(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """``pairs`` with least, the smallest ``value`` of the row's ``key``.

    The minima are a table of their own, so that Spark can split the rows of a
    frequent key over several tasks.  ``pairs`` is evaluated twice.
    """
    least = stored(pairs.groupBy(key).agg(F.min(value).alias("least"), F.count("*").alias("rows")))
    return pairs.join(least, key)


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for each node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are joined to its smallest one, then its smaller neighbours are.  Self-loops
    and repeated edges are allowed.
    """
    edges = stored(edges)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = join_to_least(both, "a", "b").where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
        joined = join_to_least(large.distinct(), "a", "b")
        small = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    least = links.groupBy("a").agg(F.min("b").alias("b"))
    return nodes.join(least, nodes["node"] == least["a"], "left").select("node", F.coalesce("b", "node").alias("component"))
