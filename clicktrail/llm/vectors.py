"""What the vector searches share: usable vectors, blocks of them, and merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows whose vectors are whole and finite.

    Of rows that repeat a vec_id, the smallest vector counts.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~broken
    return rows.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def each_below(count: Column | int) -> Column:
    """A row for each number from 0 to count - 1."""
    last = (count if isinstance(count, Column) else F.lit(count)) - 1
    return F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """ids and row matrix of a block's rows, by id."""
    ids = table["vec_id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    """floor(scale * x) of every component x, for exact sums of products.

    64-bit numbers where such sums surely fit them, else Python's unbounded ones.
    """
    scaled = np.floor(vectors * scale)
    if 8.0 * scaled.shape[1] * np.abs(scaled).max(initial=0) ** 2 < 2.0 ** 62:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


def smallest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k smallest scores, the first ones among equals, in order."""
    if len(scores) > k and scores.dtype != object:
        limit = np.partition(scores, k - 1)[k - 1]
        places = np.flatnonzero(scores <= limit)
        return places[np.argsort(scores[places], kind="stable")[:k]]
    return np.argsort(scores, kind="stable")


def merge(found: DataFrame, k: int, best_first: str) -> DataFrame:
    """Each query's k best of what the blocks found; ties go to the smaller vec_id."""
    order = F.desc("score") if best_first == "desc" else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
