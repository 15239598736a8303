"""Joining documents by the Jaccard similarity of their word shingles.

Small and large sets are joined in different ways.  Two small sets are similar
exactly if they share a subset of the size that their sizes call for, so all
such subsets of a small set are enumerated and matched.  Large sets have too
many subsets; they are found through parts that they share, and compared exactly.
The boundary lies where both ways cost least.

A large set is dealt into more parts, by the hashes of its shingles, than there can
be shingles that only one of two similar sets holds.  So at least one part is the
same in both.  A part holds several shingles, which unrelated texts hardly ever have
in common, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import broadcast_if_small, connected_components, join_to_least, stored
from .text_hashing import mix64, shingle_sets

_ENUMERABLE = 24
_WAYS = 12
_REMEMBERED = 100_000
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 400_000


def _least_size(size: int, percent: int) -> int:
    """The fewest elements of a set similar to one of ``size``."""
    return -(-percent * size // 100)


def _shared(a: int, b: int, percent: int) -> int:
    """The fewest common elements of similar sets of sizes a and b."""
    return -(-percent * (a + b) // (100 + percent))


def _differing(total: int, percent: int) -> int:
    """The most elements that only one of two similar sets holds, which have ``total`` together."""
    return (100 - percent) * total // (100 + percent)


@lru_cache(maxsize=100_000)
def _partitions(size: int, percent: int) -> list[tuple[int, int]]:
    """(parts, how many of them may be left out) of the ways to deal out a set.

    Sizes are divided into classes.  Two sets meet in the class of the larger one, so a
    set is dealt out for each class that holds its own size or a larger similar set's.
    """
    found, first, largest = [], 1, 100 * size // percent
    while first <= largest:
        last = max(first, first * 3 // 2)
        if last >= size:
            differing = _differing(2 * last, percent)
            parts = differing + 2 + differing // 8
            found.append((parts, parts - 1 - _differing(size + min(last, largest), percent)))
        first = last + 1
    return found


def part_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts, of which any similar set has at least one.

    Parts of fewer than two shingles are left out, as popular phrases would be among
    them, and then the last parts, as long as another common part is certain.  If the
    first are too many, the set is also dealt out in a further way, and so are the sets
    similar to it that have the same trouble.
    """
    keys = []
    for parts, spare in _partitions(len(members), percent):
        for way in range(_WAYS):
            dealt = mix64(members + np.uint64(way)) if way else members
            part = (dealt % np.uint64(parts)).astype(np.int64)
            kept = np.bincount(part, minlength=parts) > 1
            more = spare - np.count_nonzero(~kept)
            if more > 0:
                kept[-more:] = False
            # Doubles add halves of the hashes exactly.
            low = np.bincount(part, dealt & np.uint64(0xFFFFFFFF), parts)[kept].astype(np.uint64)
            high = np.bincount(part, dealt >> np.uint64(32), parts)[kept].astype(np.uint64)
            keys.append(mix64(low + (high << np.uint64(32)) + np.uint64(parts)))
            if more >= 0:
                break
        else:
            keys.append(np.array([parts], np.uint64))
    return np.concatenate(keys)


def _partners(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(other size, common elements) of the different sets that can be similar."""
    for other in range(_least_size(size, percent), 100 * size // percent + 1):
        shared = _shared(size, other, percent)
        if shared <= min(size, other) and shared < max(size, other):
            yield other, shared


def _subset_count(size: int, percent: int) -> int:
    return sum(comb(size, shared) for _, shared in _partners(size, percent))


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size to enumerate, by the rows that either way handles.

    ``sizes`` counts the sets of each enumerable size.  A set beyond the boundary
    costs its parts and its shipment; so does one that is close enough below to be
    similar to one beyond.
    """
    def cost(boundary: int) -> float:
        near = _least_size(boundary + 1, percent)
        return sum(count * ((_subset_count(n, percent) if n <= boundary else 0)
                            + (sum(parts - spare for parts, spare in _partitions(n, percent)) + n if n >= near else 0))
                   for n, count in sizes.items())
    return min(range(1, _ENUMERABLE + 1), key=cost)


def _subset_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each subset that a similar set of another document can share."""
    size, keys = len(members), []
    whole = members.sum(dtype=np.uint64)
    for other, shared in _partners(size, percent):
        dropped = np.array(list(combinations(range(size), size - shared)), dtype=np.int64)
        sums = whole - members[dropped].sum(axis=1, dtype=np.uint64)
        keys.append(mix64(sums + np.uint64(min(size, other) * 65536 + max(size, other))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, row_key, n and set_id (a hash of the set) of each document."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column(2), width):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                             ["doc_id", "row_key", "n", "set_id"])

    return docs.mapInArrow(build, "doc_id long, row_key long, n long, set_id long")


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(_signed(mix64(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))))[0])


def _meetings(docs: DataFrame, width: int, percent: int, boundary: int) -> DataFrame:
    """Pairs (a, b, similar) that chain together all similar sets.

    Sets of up to ``boundary`` that meet are similar, larger ones may be.
    """
    near = _least_size(boundary + 1, percent)

    def table_of(rows: list[tuple[int, np.ndarray, bool]]) -> pa.RecordBatch:
        lengths = [len(keys) for _, keys, _ in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([name for name, _, _ in rows], np.int64), lengths)),
             pa.array(_signed(np.concatenate([keys for _, keys, _ in rows]))),
             pa.array(np.repeat([similar for _, _, similar in rows], lengths))], ["set_id", "key", "similar"])

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies give their keys once, as far as this is remembered
        for batch in batches:
            rows, held = [], 0
            if len(seen) > _REMEMBERED:
                seen.clear()
            for shingles in shingle_sets(batch.column(2), width):
                name = _set_id(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                if len(shingles) <= boundary:
                    rows.append((name, _subset_keys(shingles, percent), True))
                    held += len(rows[-1][1])
                if len(shingles) >= near:
                    rows.append((name, part_keys(shingles, percent), False))
                    held += len(rows[-1][1])
                if held > 500_000:
                    yield table_of(rows)
                    rows, held = [], 0
            if held:
                yield table_of(rows)

    keys = docs.mapInArrow(keys_of, "set_id long, key long, similar boolean")
    least = F.min("set_id").over(Window.partitionBy("key", "similar"))
    return keys.select(F.col("set_id").alias("a"), least.alias("b"), "similar").where("a != b").distinct()


def _overlaps(rows: np.ndarray, elements: np.ndarray, count: int) -> np.ndarray:
    """Common elements of every two of ``count`` sets, scanning the list of each element."""
    order = np.argsort(elements, kind="stable")
    rows, elements = rows[order], elements[order]
    begins = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    lengths = np.diff(np.append(begins, len(elements)))
    common = np.zeros((count, count), dtype=np.float32)
    # Long lists as columns of a matrix, whose product counts what rows share.
    long = np.flatnonzero(lengths > 16)
    for first in range(0, len(long), 4096):
        some = long[first:first + 4096]
        at = np.repeat(begins[some] - np.cumsum(lengths[some]) + lengths[some], lengths[some]) + np.arange(lengths[some].sum())
        columns = np.zeros((count, len(some)), dtype=np.float32)
        columns[rows[at], np.repeat(np.arange(len(some)), lengths[some])] = 1
        common += columns @ columns.T
    # Short lists pair by pair.
    place = np.arange(len(elements)) - np.repeat(begins, lengths)
    brief = np.repeat(lengths <= 16, lengths)
    for gap in range(1, 16):
        later = np.flatnonzero(brief & (place >= gap))
        if not len(later):
            break
        pairs = np.bincount(rows[later - gap] * count + rows[later], minlength=count * count)
        common += (pairs.reshape(count, count) + pairs.reshape(count, count).T).astype(np.float32)
    return common


def _spread_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked set and the smallest id that it reaches in the block."""
    np.fill_diagonal(linked, True)
    reached = ids.copy()
    while True:
        further = np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1)
        if (further == reached).all():
            break
        reached = further
    several = linked.sum(axis=1) > 1
    return ids[several], reached[several]


def link_block(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar sets."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = _overlaps(rows, np.concatenate(sets), len(sets)).astype(np.int64)
    return _spread_links(100 * common >= percent * (sizes[:, None] + sizes - common), ids)


def _plan_blocks(chained: DataFrame, percent: int) -> DataFrame:
    """Add chain, blocks and block to sets (component, set_id, n): who meets whom.

    Small chains share tasks.  The sets of a large chain are divided by size, as
    a set can only be similar to those of its own and the next size class, and
    further into blocks that all meet each other.
    """
    blocks = (1 + F.greatest(F.count("*") / _BLOCK_SETS, F.sum("n") / _BLOCK_SHINGLES).cast("long")).alias("blocks")
    chained = chained.checkpoint()
    large = chained.groupBy("component").agg(blocks).where("blocks > 1").select("component", F.lit(True).alias("large"))
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    divided = chained.join(large.checkpoint(), "component", "left").withColumn("class", F.explode(
        F.when(F.col("large"), F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(-1).cast("long")))))
    pools = 1 + chained.count() // _BLOCK_SETS
    divided = divided.withColumn("chain", F.when(F.col("large"), F.xxhash64("component", "class"))
                                 .otherwise(F.pmod(F.xxhash64("component"), F.lit(pools)))).drop("large", "class")
    counted = divided.checkpoint()
    parts = counted.groupBy("chain").agg(blocks).checkpoint()
    return counted.join(parts, "chain").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))


def _compare_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between planned sets (with shingles), each two blocks in a task."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    meeting = rows.select("set_id", "n", "chain", "block", "shingles", other).select(
        "set_id", "n", "chain", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "shingles")

    def compare(block: pa.Table) -> pa.Table:
        members = block["shingles"].combine_chunks()
        at, flat = members.offsets.to_numpy(), members.values.to_numpy().view(np.uint64)
        sets = [flat[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]
        a, b = link_block(block["set_id"].to_numpy(), block["n"].to_numpy(), sets, percent)
        return pa.table({"a": a, "b": b})

    return meeting.groupBy("chain", "one", "two").applyInArrow(compare, "a long, b long").where("a != b")


def _large_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the similar ones of the sets that ``pairs`` chain together.

    They are few, so that their whole texts are read again and compared exactly.
    """
    chained = connected_components(pairs).withColumnRenamed("node", "set_id").checkpoint()
    planned = _plan_blocks(chained.join(sets, "set_id"), percent).select(
        "row_key", "set_id", "n", "chain", "block", "blocks")
    kept = ["set_id", "n", "chain", "block", "blocks"]
    texts = docs.join(broadcast_if_small(planned), "row_key").select(*kept, "text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.array([_signed(s) for s in shingle_sets(batch.column(5), width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], members], [*kept, "shingles"])

    members = texts.mapInArrow(
        rebuild, "set_id long, n long, chain long, block long, blocks long, shingles array<long>")
    return _compare_blocks(members, percent)


def row_key() -> Column:
    """A hash of doc_id and text: a name for a row even where ids are null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, row_key, n (shingles) and component of each row, for ``similar_documents``.

    Rows that links lead to have the same component, whether they have a doc_id or
    not.  It is null for a text without words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
                       F.col("text").cast("string").alias("text"))
    # Shingles are hashed anew for each use, which costs less than the space to keep them.
    every = _document_sets(docs, width).checkpoint()
    sets = every.where("n > 0").groupBy("set_id").agg(
        F.min("row_key").alias("row_key"), F.first("n").alias("n")).checkpoint()
    small = sets.where(F.col("n") <= _ENUMERABLE).groupBy("n").count()
    boundary = choose_boundary({r[0]: r[1] for r in small.collect()}, percent)  # at most _ENUMERABLE rows

    met = stored(_meetings(docs, width, percent, boundary))
    links = _large_links(docs, sets, met.where("NOT similar").select("a", "b"), width, percent).unionByName(
        met.where("similar").select("a", "b"))
    components = connected_components(links).checkpoint()

    return every.join(components, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "row_key", "n", F.coalesce("component", "set_id").alias("component"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar sets of word shingles.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  A
    document's set holds its distinct shingles of ``width`` words, or all its
    words as one if there are fewer.  Two documents are linked if their sets'
    Jaccard similarity is at least ``percent`` per cent.  Returns for each row:
    doc_id, n_shingles, component_id, the smallest doc_id that links lead to, and
    row_key, which tells apart rows of one doc_id (see ``row_key``).  A null text or
    one without words is linked with nothing.  A row without a doc_id takes part;
    its component_id is null if no row that it is linked with has one.

    Sets are told apart by 64-bit hashes.
    """
    labelled = group_similar(docs, width, percent)
    joined = join_to_least(labelled.where("n > 0"), "component", "doc_id").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("least").alias("component_id"), "row_key")
    return joined.unionByName(labelled.where("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), "row_key"))
