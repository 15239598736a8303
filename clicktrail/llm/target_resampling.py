"""Drawing the documents that resemble a target collection, by importance resampling.

Features are runs of words, hashed into buckets.  An array holds for each bucket
how much more frequent it is in the target texts than in the documents; the mean
over a document's features is its weight.  Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to their weights, without
replacement.  The sums are ranked by a radix sort whose passes run over all tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import stored

# Words are runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_SLICE_BYTES = 1 << 20


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, slice by slice of a long text.

    The first array of each slice holds its single words.
    """
    text, start, before = text.translate(_WORD_BYTES), 0, []
    while start < len(text):
        end = text.find(b" ", start + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        # Runs grow word by word; those that end before this slice were given already.
        hashes, spaced = list(map(crc32, words)), [b" " + w for w in words]
        for length in range(1, longest + 1):
            if length > 1:
                hashes = list(map(crc32, islice(spaced, length - 1, None), hashes))
            yield np.array(hashes[max(0, len(before) - length + 1):], dtype=np.int64) % buckets
        before, start = words[len(words) - longest + 1:] if longest > 1 else [], end


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py() or b"", longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    counted = texts.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():  # at most ``buckets`` rows
        total[bucket] = features
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    own_total, target_total = int(own.sum()) + len(own), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * own_total / ((s + 1) * target_total)))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def place_by_keys(rows: DataFrame, keys: list[Column], digit_bits: int = 12, block_rows: int = 1 << 16) -> DataFrame:
    """``rows`` with place, their place from 0 in ascending order of whole-numbered keys.

    The keys, most significant first, hold no null.  The least significant digit is
    sorted first.  Each pass counts the digits of every block of rows, turns the counts
    into where each block's rows with each digit go, and keeps the order of equals.  So
    no task sees more than a block, whatever the keys are.
    """
    names = [f"key{i}" for i in range(len(keys))]
    rows = stored(rows.select("*", *[k.cast("long").alias(n) for k, n in zip(keys, names, strict=True)])
                  .withColumn("place", F.monotonically_increasing_id()))
    bounds = rows.agg(*[f(n) for n in names for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return rows.drop(*names)
    digits = []
    for n, least, most in reversed(list(zip(names, bounds[::2], bounds[1::2], strict=True))):
        # Flipping the sign orders numbers as unsigned ones, where the difference might overflow.
        value = F.col(n) - least if most - least < 1 << 63 else F.col(n).bitwiseXOR(F.lit(-1 << 63))
        digits += [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << digit_bits) - 1))
                   for shift in range(0, (most - least).bit_length(), digit_bits)]

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    for digit in digits or [F.lit(0).cast("long")]:
        dealt = rows.withColumn("digit", digit).withColumn("block", F.expr(f"place div {block_rows}"))
        counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("rows"))
        totals = counts.groupBy("digit").agg(F.sum("rows").alias("rows"))  # a row for each value of a digit
        smaller = totals.select("digit", F.coalesce(F.sum("rows").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))
        within = F.coalesce(F.sum("rows").over(earlier.partitionBy("digit").orderBy("block")), F.lit(0))
        starts = counts.join(F.broadcast(smaller), "digit").select("digit", "block", (F.col("smaller") + within).alias("start"))
        number = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
        rows = stored(dealt.withColumn("number", number).join(starts, ["digit", "block"])
                      .withColumn("place", F.col("start") + F.col("number")).select(*rows.columns))
    return rows.drop(*names)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Weigh all documents by their likeness to the target texts, and draw ``percent`` of them.

    ``docs`` has doc_id (a whole number) and text, ``target`` has text.  Returns a row
    for each row of ``docs``: doc_id, n_features, weight, score (weight and noise, in
    thousandths) and rank.  Of the documents with at least ``least_words`` words, those
    with the highest scores have a rank, from 1; ties go to the smaller doc_id.

    A null or empty text has no features and weight 0.  Rows that repeat a doc_id are
    documents of their own; those without one share their noise and lose ties.  Without
    target texts, frequent features weigh less than rare ones.  Whole texts count.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))

    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = features = total = 0
                for k, found in enumerate(feature_buckets(text.as_py() or b"", longest, buckets)):
                    words += len(found) if k % longest == 0 else 0
                    features += len(found)
                    total += int(gains[found].sum())
                weight = total // features if features else 0
                out.append((doc_id, words, features, weight, weight + noise(doc_id)))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "words", "n_features", "weight", "score"])

    weighed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long, score long"))
    long_enough = F.col("words") >= least_words
    drawn = weighed.where(long_enough).count() * percent // 100
    placed = place_by_keys(weighed.where(long_enough), [
        -F.col("score"), F.col("doc_id").isNull().cast("long"), F.coalesce("doc_id", F.lit(0))])
    ranked = placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    short = weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(short.select(*columns))
