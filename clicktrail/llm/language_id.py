"""Language identification from character n-grams.

A multinomial logistic regression on hashed TF-IDF n-grams, trained by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at exactly 0.  A temperature fitted on texts outside the training makes
the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text_hashing import slices

DIMENSIONS = 1 << 13
UNDETERMINED = "und"


class _Letters:
    """Each code point's lower-case form, or 0 for what isn't a letter."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((ord(c.lower()[0]) if (c := chr(x)).isalpha() else 0
                                     for x in range(0x110000)), dtype=np.uint32, count=0x110000)
        return cls.table


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices of n-gram counts (1 to 3 characters) for a few texts each, in order.

    What isn't a letter counts as a gap, case is ignored, and a text without
    letters has a row of zeros.
    """
    for _, part in slices(texts, 400_000):
        strings = [t or "" for t in part.to_pylist()]
        letters = _Letters.get()[np.frombuffer((" " + " ".join(strings) + " ").encode("utf-32-le", "surrogatepass"),
                                               dtype=np.uint32)].astype(np.uint64)
        pairs = letters[:-1] * np.uint64(0x9E3779B1) + letters[1:]
        triples = pairs[:-1] * np.uint64(0x85EBCA77) + letters[2:]
        hashed = np.stack([
            np.where(known, (gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(51), DIMENSIONS)
            for gram, known in ((letters[1:-1], letters[1:-1] > 0), (pairs[1:], (letters[1:-1] + letters[2:]) > 0),
                                (triples, letters[1:-1] > 0))]).astype(np.int64)
        at = 0
        for first in range(0, len(strings), 128):
            few = strings[first:first + 128]
            counts = np.empty((len(few), DIMENSIONS), dtype=np.float32)
            for row, text in enumerate(few):
                counts[row] = np.bincount(hashed[:, at:at + len(text)].ravel(),
                                          minlength=DIMENSIONS + 1)[:DIMENSIONS]
                at += len(text) + 1
            yield counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax((_weighted(counts, self.idf) @ self.weights + self.bias) / self.temperature)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = counts * idf
    return vectors / np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_the_leader(vectors: np.ndarray, classes: np.ndarray, count: int, passes: int = 6,
                      rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.05,
                      batch: int = 16, seed: int = 17) -> np.ndarray:
    """Weights of a multinomial regression, by the proximal form with a rate for each weight."""
    lead = np.zeros((vectors.shape[1], count))
    squares = np.zeros_like(lead)
    rng = np.random.default_rng(seed)

    def weights() -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - lasso, 0)
        return -shrunk / ((1 + np.sqrt(squares)) / rate + ridge)

    for _ in range(passes):
        for few in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // batch)):
            now, x = weights(), vectors[few]
            error = _softmax(x @ now)
            error[np.arange(len(few)), classes[few]] -= 1
            gradient = x.T @ error
            grown = squares + gradient ** 2
            lead += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * now
            squares = grown
    return weights()


def fit_languages(docs: DataFrame, per_language: int = 400, seed: int = 17) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a lang or text are left out.

    The weights are fitted on about ``per_language`` texts of each language, and
    document frequencies are counted over all rows.  Without labelled texts the
    model knows no language.
    """
    docs = docs.where("lang is not null and text is not null").select(
        F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"))
    totals = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}  # one row for each language
    if not totals:
        return LanguageModel([], *np.zeros((3, 0)), temperature=1.0)
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / totals[name]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = docs.select("text", "lang", (draw <= share[F.col("lang")]).alias("drawn"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, frequency = ["lang", "counts", "frequency"], np.zeros(DIMENSIONS, dtype=np.int64)
        kinds = [pa.string(), pa.binary(), pa.list_(pa.int64())]
        for batch in batches:
            row = 0
            for counts in gram_counts(batch.column(0)):
                frequency += (counts > 0).sum(axis=0)
                for k in np.flatnonzero(batch.column(2).slice(row, len(counts)).to_numpy(zero_copy_only=False)):
                    grams = np.flatnonzero(counts[k])
                    packed = np.column_stack([grams, counts[k, grams]]).astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(
                            ([batch.column(1)[row + int(k)].as_py()], [packed], [None]), kinds, strict=True)], names)
                row += len(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(([None], [None], [frequency]), kinds, strict=True)], names)

    features = drawn.mapInArrow(featurise, "lang string, counts binary, frequency array<long>").checkpoint()
    frequency = np.zeros(DIMENSIONS)
    counted = features.where("lang is null").select(F.posexplode("frequency")).groupBy("pos").agg(F.sum("col"))
    for gram, number in counted.collect():  # a row for each dimension
        frequency[gram] = number
    idf = np.log((1 + sum(totals.values())) / (1 + frequency)).astype(np.float32) + 1

    sample = features.where("lang is not null").select("lang", "counts").orderBy("lang", "counts").collect()
    if not sample:
        raise ValueError("the sample of labelled texts is empty; raise per_language")
    counts = np.zeros((len(sample), DIMENSIONS), dtype=np.float32)
    for row, (_, packed) in enumerate(sample):
        grams = np.frombuffer(packed, "<u4").reshape(-1, 2)
        counts[row, grams[:, 0]] = grams[:, 1]
    classes = np.array([languages.index(r[0]) for r in sample])
    vectors = np.column_stack([_weighted(counts, idf), np.ones(len(sample), np.float32)])
    held = np.random.default_rng(seed).random(len(sample)) < 0.2
    if held.all() or not held.any():
        held[:] = False
    weights = follow_the_leader(vectors[~held], classes[~held], len(languages))
    temperature = 1.0
    if held.any():
        scores, truth = vectors[held] @ weights, classes[held]
        grid = np.geomspace(0.05, 5, 60)
        loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean() for t in grid]
        temperature = float(grid[int(np.argmin(loss))])
    return LanguageModel(languages, idf, weights[:-1].astype(np.float32), weights[-1], temperature)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of these names.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language; otherwise the score
    is the probability of the predicted language.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    place = kept.index("text")
    docs = docs.select(*kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            found, scores = [], []
            for counts in gram_counts(batch.column(place)):
                likely = model.probabilities(counts)
                lettered = counts.any(axis=1)
                found.append(np.where(lettered, likely.argmax(axis=1), len(model.languages)))
                scores.append(np.where(lettered, likely.max(axis=1), 0.0))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names[np.concatenate(found)], pa.string()),
                     pa.array(np.concatenate(scores), pa.float64())], [*kept, "lang_pred", "score"])

    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by the checksum of their id, for measuring accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
