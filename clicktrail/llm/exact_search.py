"""Exhaustive search for the highest inner products, term at a time.

A term is a dimension.  Its postings are the rows that are not 0 there, with
their weights.  Each query term scatters its weighted postings into the query's
dense array of scores, from which the highest are selected; the selections of
all blocks of rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import each_below, matrix, merge, smallest, usable_vectors, whole_numbers

_SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all queries against all rows of a block."""
    scores = np.zeros((len(queries), len(rows)), dtype=np.result_type(queries, rows))
    for term in range(rows.shape[1]):
        asking = np.flatnonzero(queries[:, term])
        posted = np.flatnonzero(rows[:, term])
        weighted = np.multiply.outer(queries[asking, term], rows[posted, term])
        if len(asking) == len(queries) and len(posted) == len(rows):
            scores += weighted
        else:
            scores[np.ix_(asking, posted)] += weighted
    return scores


def highest_products(table: DataFrame, is_query: str, k: int = 5, scale: float = 256.0,
                     block_rows: int = 4096) -> DataFrame:
    """Each query's k rows with the highest inner products of scaled integer vectors.

    ``table`` has vec_id and embedding; ``is_query`` is an SQL condition on
    vec_id.  A component x counts as floor(scale * x), of any size.  Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; a query
    with fewer than k other rows gets them all.  A score beyond 64 bits is an error.  Vectors that are null or empty, or hold a null, NaN or infinite
    component, take no part, and vectors only meet others of their length.
    """
    rows = usable_vectors(table).withColumn("is_query", F.expr(is_query)).checkpoint()
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = 1 + counts[0] // block_rows, 1 + counts[1] // block_rows

    # Every block of queries meets every block of rows in one task.
    place = F.xxhash64("vec_id")
    candidates = rows.select(
        "vec_id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(row_blocks)).alias("row_block"),
        each_below(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select(
        "vec_id", "vector", F.lit(True).alias("asks"),
        each_below(row_blocks).alias("row_block"),
        F.pmod(place, F.lit(query_blocks)).alias("query_block"))

    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"]
        out: dict[str, list] = {name: [] for name in _SCORES.names}
        if asks.to_pylist().count(True) in (0, len(block)):
            return pa.table(out, schema=_SCORES)
        query_ids, query_rows = matrix(block.filter(asks))
        ids, vectors = matrix(block.filter(pa.compute.invert(asks)))
        query_rows, vectors = whole_numbers(query_rows, scale), whole_numbers(vectors, scale)
        for first in range(0, len(query_ids), 64):  # scores of a few queries stay in cache
            part = query_ids[first:first + 64]
            scores = _accumulate(query_rows[first:first + 64], vectors)
            for query, own in zip(part.tolist(), scores, strict=True):
                others = ids != query
                best = smallest(-own[others], k)
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[others][best].tolist()
                out["score"] += own[others][best].tolist()
        return pa.table(out, schema=_SCORES)

    found = (candidates.unionByName(queries)
             .withColumn("length", F.size("vector")).groupBy("length", "row_block", "query_block")
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    return merge(found, k, "desc")
