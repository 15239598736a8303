"""Finding licence statements by their likeness to templates.

Texts are normalised (lower case, punctuation as white space) and compared, as
a whole and by paragraph and line, with the templates: by the Dice coefficient
of their word bigrams.  Only templates of a fitting size can reach the required
coefficient, so the others are not compared.

Full licences, notices and short phrases are also found within other text: runs
of three words that a template has tell where it would begin and end there, and
that passage is compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import license_documents, license_phrases, license_templates
from .text_hashing import hash_words, slices, text_bytes

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum() and chr(b) != "\n"]] = 0x20


_FULL_BYTES = 600
_PHRASE_BIGRAMS = 16


def _runs(bigrams: np.ndarray) -> np.ndarray:
    """Hashes of three words in a row."""
    return bigrams[:-1] * np.uint64(7) + bigrams[1:] * np.uint64(0x9E3779B97F4A7C15)


class _Passages:
    """Finds where texts hold something like a template."""

    def __init__(self, templates: list[tuple[str, str]], least_dice: float) -> None:
        self.least_dice, self.names, self.counts = least_dice, [n for n, _ in templates], []
        runs, sizes, needed = [(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))], [], []
        for k, (_, text) in enumerate(templates):
            bigrams = _bigrams(_PLAIN[(found := text_bytes(pa.array([text])))[0]], found[1])[0]
            hashes, places = np.unique(_runs(bigrams), return_index=True)
            if len(bigrams) <= _PHRASE_BIGRAMS:  # its last three words name the licence
                hashes, places = _runs(bigrams)[-1:], np.arange(len(bigrams) - 1)[-1:]
            runs.append((hashes, np.full(len(hashes), k), places))
            self.counts.append(Counter(bigrams.tolist()))
            sizes.append(len(bigrams))
            # Every change spoils up to three runs, and a likeness of 0.85 allows few changes.
            needed.append(1 if len(bigrams) <= _PHRASE_BIGRAMS else max(1, int(len(hashes) * (3 * least_dice - 2.15))))
        hashes, owners, places = map(np.concatenate, zip(*runs, strict=True))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.places = hashes[order], owners[order], places[order]
        self.sizes, self.needed = np.array(sizes), np.array(needed)

    def find(self, bigrams: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, float, int, int]]:
        """(text, licence, dice, first bigram, end); ``first`` has the words before each text."""
        runs = _runs(bigrams)
        if not len(self.hashes):
            return
        low = np.searchsorted(self.hashes, runs)
        at = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        if not len(at):
            return
        times = np.searchsorted(self.hashes, runs[at], "right") - low[at]
        entry = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        owner, begin = self.owners[entry], at - self.places[entry]
        text = np.searchsorted(first, at, "right") - 1
        key = text * len(self.names) + owner
        order = np.lexsort((begin, key))
        key, begin, at, owner, text = key[order], begin[order], at[order], owner[order], text[order]
        # Each copy of a template begins at about one place.
        apart = np.where(self.sizes[owner] > _PHRASE_BIGRAMS, self.sizes[owner] // 3, 0)
        edges = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(begin) > apart[1:]), [True]]))
        enough = np.diff(edges) >= self.needed[owner[edges[:-1]]]
        for i, j in zip(edges[:-1][enough].tolist(), edges[1:][enough].tolist(), strict=True):
            k, t = int(owner[i]), int(text[i])
            by_place = begin[i:j][np.argsort(at[i:j], kind="stable")]
            a = max(int(first[t]), int(np.median(by_place[:9])))
            b = min(int(first[t + 1]) - 1, int(np.median(by_place[-9:])) + int(self.sizes[k]))
            if b > a:
                common = (Counter(bigrams[a:b].tolist()) & self.counts[k]).total()
                if (dice := 2 * common / (b - a + int(self.sizes[k]))) >= self.least_dice:
                    yield t, self.names[k], dice, a, b


def _bigrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words, and where in ``data`` the first word begins."""
    words, starts = hash_words(data, at)
    return words[:-1] * np.uint64(3) + words[1:] * np.uint64(5), starts


def _parts(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Ascending bounds of all texts, of all paragraphs and of all lines."""
    ends = np.flatnonzero(data == 0x0A)
    yield at
    yield np.unique(np.concatenate([at, ends[1:][np.diff(ends) == 1]]))
    yield np.unique(np.concatenate([at, ends]))


def _separate(found: list[dict]) -> list[dict]:
    """The likenesses in order, without those that overlap a better one.

    Full licences, which can name others, come before what lies within them, and
    of equals the longer one counts.
    """
    kept: list[dict] = []
    for one in sorted(found, key=lambda x: (x["end"] - x["start"] < _FULL_BYTES, -x["dice"], x["start"] - x["end"])):
        if all(one["end"] <= x["start"] or x["end"] <= one["start"] for x in kept):
            kept.append(one)
    return sorted(kept, key=lambda x: x["start"])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  least_dice: float = 0.85) -> DataFrame:
    """doc_id and licenses: the licence, dice, start and end of each likeness.

    ``docs`` has doc_id and text.  Of a passage that is like several templates
    the best counts, the first of equals, and so it does of passages that overlap.  Offsets are in UTF-8 bytes, the end exclusive.  A
    null or empty text has no licences; every input row gives one row.
    """
    within = templates
    if templates is None:
        templates = license_templates()
        within = templates + license_phrases() + license_documents()
    passages = _Passages(within, least_dice)
    known = []
    for name, text in templates:
        data, at = text_bytes(pa.array([text]))
        known.append((name, Counter(_bigrams(_PLAIN[data], at)[0].tolist())))
    sizes = np.array([sum(c.values()) for _, c in known])
    familiar = np.array(sorted({b for _, counts in known for b in counts}), dtype=np.uint64)

    def best(bigrams: Counter, size: int) -> tuple[float, str] | None:
        # Dice is 2 * common / (a + b) and at most 2 * min(a, b) / (a + b).
        fitting = np.flatnonzero(2 * np.minimum(sizes, size) >= least_dice * (sizes + size))
        scores = [(2 * (bigrams & known[k][1]).total() / (size + int(sizes[k])), -int(k)) for k in fitting]
        score, k = max(scores, default=(0.0, 0))
        return (score, known[-k][0]) if score >= least_dice else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out: list[dict[tuple[int, int], dict]] = [{} for _ in range(len(batch))]
            for row, part in slices(batch.column(1)):
                data, at = text_bytes(part)
                data = _PLAIN[data]
                bigrams, starts = _bigrams(data, at)
                hits = np.flatnonzero(np.isin(bigrams, familiar))
                for bounds in _parts(data, at) if len(hits) else ():
                    first = np.searchsorted(starts, bounds)  # words before each bound
                    for p in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                        a, b = int(first[p]), int(first[p + 1]) - 1
                        if b <= a or 2 * sizes.max() < least_dice * (sizes.max() + b - a):
                            continue
                        if found := best(Counter(bigrams[a:b].tolist()), b - a):
                            text = int(np.searchsorted(at, bounds[p], "right")) - 1
                            while at[text + 1] <= starts[a]:
                                text += 1
                            start = int(starts[a] - at[text])
                            out[row + text][start, b - a] = {
                                "license": found[1], "dice": found[0], "start": start,
                                "end": int(min(bounds[p + 1], at[text + 1]) - at[text])}
                for text, name, dice, a, b in passages.find(bigrams, np.searchsorted(starts, at)):
                    start, end = int(starts[a]), int(starts[b])
                    while end < at[text + 1] and data[end] not in b" \n":
                        end += 1
                    key = (start - int(at[text]), b - a)
                    if key not in out[row + text] or out[row + text][key]["dice"] < dice:
                        out[row + text][key] = {"license": name, "dice": dice, "start": key[0], "end": end - int(at[text])}
            listed = pa.array([_separate(list(found.values())) for found in out], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), listed], ["doc_id", "licenses"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "licenses array<struct<license:string,dice:double,start:int,end:int>>")
