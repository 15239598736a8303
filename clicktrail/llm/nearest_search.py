"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are rotated at random and kept in lists around centroids.  A query
scans the lists nearest to it in blocks of columns: after each block, the
partial distances of a random rotation tell with high confidence which
candidates cannot be among the nearest any more, and those are abandoned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import FOUND, each_below, matrix, merge, smallest, usable_vectors


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 17) -> np.ndarray:
    """k-means centroids of the sample's rows."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = nearest_lists(sample, centroids, 1)[:, 0]
        for j in range(len(centroids)):
            if (own := nearest == j).any():
                centroids[j] = sample[own].mean(axis=0)
    return centroids


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    distances = (centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T
    return np.argsort(distances, axis=1, kind="stable")[:, :count]


def scan_block(query: np.ndarray, columns: list[np.ndarray], k: int, confidence: float) -> np.ndarray:
    """Places of the candidates that can be among the k nearest of a block.

    ``columns`` holds the rotated candidates in blocks of columns.
    """
    size, total = len(columns[0]), len(query)
    first = min(size, 4 * k)
    pieces = np.split(query, np.cumsum([c.shape[1] for c in columns])[:-1])
    head = sum(((c[:first] - q) ** 2).sum(axis=1) for c, q in zip(columns, pieces, strict=True))
    if size <= k:
        return np.arange(size)
    limit = np.partition(head, k - 1)[k - 1]
    left, partial, seen = np.arange(size), np.zeros(size), 0
    for column, piece in zip(columns, pieces, strict=True):
        partial = partial + ((column[left] - piece) ** 2).sum(axis=1)
        seen += column.shape[1]
        # A random part of the dimensions over- or underrates the distance by
        # little; the allowance shrinks as more of them are known.
        allowance = 1.0 if seen == total else (1 + confidence / np.sqrt(seen)) ** 2
        keep = partial * (total / seen) <= limit * allowance * (1 + 1e-9)
        left, partial = left[keep], partial[keep]
    return left


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 10, lists: int = 64, probed: int = 46,
                       sample_rows: int = 8192, confidence: float = 2.1, column_block: int = 16,
                       block_rows: int = 1024, seed: int = 17) -> DataFrame:
    """Each query's k nearest rows found by Euclidean distance.

    ``table`` has vec_id and embedding; ``is_query`` is an SQL condition on
    vec_id.  The centroids of the ``lists`` lists are fitted on about
    ``sample_rows`` vectors; every vector is in a list, and each query scans the
    ``probed`` nearest lists.  Returns query_id, rank (from 1), vec_id and score,
    the exact distance of the original vectors, ties to the smaller vec_id.
    Vectors that are null, empty or zero, or hold a null, NaN or infinite
    component, take no part, nor do those whose length isn't the most frequent.
    """
    rows = usable_vectors(table).where(F.exists("vector", lambda x: x != 0)).select(
        "vec_id", "vector", F.expr(is_query).alias("is_query")).checkpoint()
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    found_type = "query_id long, vec_id long, score double"
    if lengths is None:
        return merge(table.sparkSession.createDataFrame([], found_type), k, "asc")
    length, total = lengths
    rows = rows.where(F.size("vector") == length)
    share = F.pmod(F.xxhash64(F.lit(seed), F.col("vec_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(share <= sample_rows / total).select("vec_id", "vector").toArrow()
    if not len(sample):
        sample = rows.limit(1).select("vec_id", "vector").toArrow()
    centroids = fit_centroids(matrix(sample)[1], lists, seed=seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))[0]

    @F.pandas_udf("array<int>")
    def lists_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(nearest_lists(np.stack(vectors.to_numpy()), centroids, probed).astype(np.int32)))

    listed = rows.withColumn("near", lists_of("vector")).checkpoint()
    # Large lists are scanned in parts; there are at most ``lists`` counts.
    counts = {r[0]: r[1] for r in listed.groupBy(F.col("near")[0]).count().collect()}
    parts = F.create_map(*[F.lit(x) for j in range(len(centroids))
                           for x in (j, 1 + counts.get(j, 0) // block_rows)])
    asking = 1 + listed.where("is_query").count() // block_rows
    place = F.xxhash64("vec_id")
    candidates = listed.select("vec_id", "vector", F.lit(False).alias("asks"), F.col("near")[0].alias("list"))
    candidates = candidates.select(
        "vec_id", "vector", "asks", "list", F.pmod(place, parts[F.col("list")]).alias("part"),
        each_below(asking).alias("query_block"))
    queries = listed.where("is_query").select(
        "vec_id", "vector", F.lit(True).alias("asks"), F.explode("near").alias("list"),
        F.pmod(place, F.lit(asking)).alias("query_block"))
    queries = queries.select(
        "vec_id", "vector", "asks", "list",
        each_below(parts[F.col("list")]).alias("part"), "query_block")

    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"]
        out: dict[str, list] = {name: [] for name in FOUND.names}
        if asks.to_pylist().count(True) in (0, len(block)):
            return pa.table(out, schema=FOUND)
        query_ids, query_rows = matrix(block.filter(asks))
        ids, vectors = matrix(block.filter(pa.compute.invert(asks)))
        rotated = vectors @ rotation
        columns = [np.ascontiguousarray(rotated[:, c:c + column_block]) for c in range(0, length, column_block)]
        for query, own, turned in zip(query_ids.tolist(), query_rows, query_rows @ rotation, strict=True):
            # One more than k, as the query itself may be in the block.
            left = scan_block(turned, columns, k + 1, confidence)
            left = left[ids[left] != query]
            exact = np.sqrt(((vectors[left] - own) ** 2).sum(axis=1))
            best = smallest(exact, k)
            out["query_id"] += [query] * len(best)
            out["vec_id"] += ids[left[best]].tolist()
            out["score"] += exact[best].tolist()
        return pa.table(out, schema=FOUND)

    found = (candidates.unionByName(queries).groupBy("list", "part", "query_block")
             .applyInArrow(search, found_type))
    return merge(found, k, "asc")
