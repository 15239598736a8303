"""Importance resampling against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import target_resampling
from clicktrail.llm.target_resampling import draw_like_target, feature_buckets, place_by_keys

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def plain_draw(docs, target, percent, least_words, buckets):
    def bucket(feature):
        return crc32(feature.encode()) % buckets
    own = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    ratio = (own.total() + buckets) / (wanted.total() + buckets)
    rows, eligible = [], []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * ratio / (own[b] + 1))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(found), weight, score, None])
        if len(words) >= least_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


def test_draw_equals_plain_version(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["the", "The", "über", "日本", "x1", "a_b", "end.", "-", "don't"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 30)))) for i in range(200)]
    docs += [(None, "no id " * 5), (None, None), (7, docs[7][1]), (7, "the same id " * 4), (-3, ""), (2 ** 62, "far " * 9)]
    target = [" ".join(rng.choice(vocabulary[:20], 20)) for _ in range(9)] + [None, ""]
    # n_features and rank stand for columns of the input with clashing names.
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, rank string, n_features int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = draw_like_target(table, wanted, percent=40, least_words=5, buckets=50).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, plain_draw(docs, target, 40, 5, 50)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "some words of a text " * 5)], none.schema)
    assert draw_like_target(none, one).count() == 0
    assert [r["rank"] for r in draw_like_target(one, none, percent=100).collect()] == [1]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_long_texts_are_read_in_slices(monkeypatch, longest):
    text = " ".join(f"word{i % 13}." for i in range(300)).encode()
    whole = np.sort(np.concatenate(list(feature_buckets(text, longest, 1000))))
    monkeypatch.setattr(target_resampling, "_SLICE_BYTES", 20)
    slices = list(feature_buckets(text, longest, 1000))
    assert len(slices) > 50 * longest and sum(map(len, slices[::longest])) == 300
    assert np.array_equal(np.sort(np.concatenate(slices)), whole)


def test_places_of_frequent_and_extreme_keys(spark):
    rng = np.random.default_rng(6)
    keys = [(int(a), int(b)) for a, b in zip(rng.choice([-5, 0, 0, 0, 9], 500), rng.integers(-2 ** 63, 2 ** 63 - 1, 500))]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(5)
    placed = place_by_keys(rows, [F.col("a"), F.col("b")], digit_bits=11, block_rows=16).orderBy("place").collect()
    assert [r["place"] for r in placed] == list(range(500))
    assert [(r["a"], r["b"]) for r in placed] == sorted(keys)
