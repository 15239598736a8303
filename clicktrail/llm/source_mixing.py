"""Mixing document sources to target weights without sorting the documents.

Every document has a fixed pseudo-random hash.  Sizes are summed by source and
hash bucket; the running sums of these histograms show in which bucket a
source's budget ends, and only that bucket is divided further.  The outcome is
one hash threshold for each source, so that taking documents is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import stored

_BITS = 12
_LEVELS = 5


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most_repeats: int = 3) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has a row for each source: source, source_size.  Sources ordered
    by code point, null last, have the weights in turn.  They share the sum of
    all sizes by weight; no target exceeds ``most_repeats`` times its source's
    size, and what is above goes to the others by weight.
    """
    every = F.lit(1)
    in_order = Window.partitionBy(every).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.select("source", "source_size",
                            F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("w"))
    # Sources reach their limits in the order of limit by weight.  The first one
    # that stays below its limit fixes the share of a unit of weight for the rest.
    limit = F.col("source_size") * most_repeats
    before = (Window.partitionBy(every).orderBy(limit / F.col("w"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(every)
    unit = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / (F.sum("w").over(whole) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    below = weighted.withColumn("unit", unit).withColumn("free", F.col("unit") * F.col("w") <= limit)
    share = F.min(F.when(F.col("free"), F.struct(limit / F.col("w"), F.col("unit")))).over(whole)
    return below.select(
        "source", "source_size",
        F.least(limit.cast("double"), F.coalesce(share["unit"] * F.col("w"), limit.cast("double")))
        .alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """source_key, rounds, cut: all documents are taken ``rounds`` times, and
    those whose hash is below ``cut`` once more."""
    rounds = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.select("source_key", rounds.alias("rounds"),
                           (F.col("target") - rounds * F.col("source_size")).alias("budget"),
                           F.lit(0).cast("long").alias("cut"))
    for level in range(_LEVELS):
        left = _BITS * (_LEVELS - 1 - level)  # bits below this level's bucket
        cell = F.shiftright("hash", left)
        if level:
            inside = (rows.join(found.select("source_key", "cut"), "source_key")
                      .where(F.shiftright("hash", left + _BITS) == F.shiftright("cut", left + _BITS)))
        else:
            inside = rows
        histogram = inside.groupBy("source_key", cell.alias("cell")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source_key").orderBy("cell"))
        summed = histogram.select("source_key", "cell", "size", running.alias("reached"))
        # Documents before the bucket in which the budget ends are taken whole.
        ends = (summed.join(found, "source_key").where(F.col("reached") > F.col("budget"))
                .groupBy("source_key", "rounds")
                .agg(F.min(F.struct("cell", "size", "reached", "budget")).alias("at"))
                .select("source_key", "rounds",
                        (F.col("at.budget") - F.col("at.reached") + F.col("at.size")).alias("budget"),
                        F.shiftleft("at.cell", left).alias("cut"), F.col("at.size").alias("last")))
        found = ends.checkpoint()
    # The bucket is a single hash now: take it if that comes closer to the budget.
    return found.select("source_key", "rounds",
                        (F.col("cut") + (F.col("budget") * 2 > F.col("last")).cast("long")).alias("cut"))


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("null"))


def _document_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _BITS * _LEVELS)


def _copies(document_hash: Column) -> Column:
    extra = (document_hash < F.col("cut")).cast("int")
    return F.coalesce(F.col("rounds") + extra, F.lit(0)).cast("int")


def _measure(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source_key, source, size and hash of each document."""
    return docs.select(
        "doc_id", _source_key(F.col("source")).alias("source_key"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), _document_hash(F.col("doc_id"), seed).alias("hash")).checkpoint()


def _plan(rows: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """A row for each source: source_key, source_size, target, rounds and cut.

    It is a stored table, so that Spark knows its size and broadcasts it if small.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most_repeats).withColumn(
        "source_key", _source_key(F.col("source"))).drop("source").checkpoint()
    return stored(targets.join(_thresholds(rows, targets), "source_key", "left"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns a
    row for each input row: doc_id, size (words of the text), source_size,
    target and copies.  A null text has size 0, null is a source of its own,
    and repeated rows with one doc_id are taken alike.  A source without words
    has target 0.  The same rows and seed give the same copies in every run.
    """
    rows = _measure(docs, seed)
    return rows.join(_plan(rows, weights, most_repeats), "source_key").select(
        "doc_id", "size", "source_size", "target", _copies(F.col("hash")).alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
             seed: int = 17) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, which can be never.

    All columns are kept.  The choice is that of ``mix_sources``, made by a filter
    on the document's hash.
    """
    plan = _plan(_measure(docs, seed), weights, most_repeats).select("source_key", "rounds", "cut")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), _source_key(F.col("source")).alias("source_key"),
                        _document_hash(F.col("doc_id"), seed).alias("hash"))
    taken = keyed.join(plan, "source_key").select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("hash")))))
    return taken.select("row.*")
