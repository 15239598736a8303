"""The stages from documents to training sequences, on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from clicktrail.llm.sequence_packing import read_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], DOCS)


def test_sequences_hold_all_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "some words", 2: "word " * 5000, 3: None, 4: "été"}
    found = {i: {} for i in texts}
    for row in pipeline.pack_sequences(spark, documents(spark, texts.items()), "").collect():
        assert sum(p["length"] for p in row["pieces"]) == len(row["tokens"]) <= 2048
        for p in row["pieces"]:
            found[p["doc_id"]][p["start"]] = row["tokens"][p["offset"]:p["offset"] + p["length"]]
    for i, text in texts.items():
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_tokens_become_numbers_a_few_sequences_at_a_time():
    ids = [[i, 65_535, *range(i % 7)] for i in range(2_000)]
    batch = pa.RecordBatch.from_pydict({"sequence_id": range(2_000), "tokens": [np.array(x, "<u2").tobytes() for x in ids],
                                        "pieces": [[i] for i in range(2_000)]})
    parts = list(read_ids(iter([batch]), id_bytes=2))
    assert max(part.num_rows for part in parts) <= 256
    rows = pa.Table.from_batches(parts).to_pydict()
    assert rows == {"sequence_id": list(range(2_000)), "tokens": ids, "pieces": [[i] for i in range(2_000)]}


def test_one_document_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, first), (2, first + " x"), (None, first), (None, second), (None, second), (None, second + " x"),
            (5, third), (5, third + " x"), (7, "alone"), (8, None)]
    kept = pipeline.drop_near_duplicates(spark, documents(spark, rows * 2), "").collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "-")[0]) for r in kept) == [
        (0, "b"), (1, "a"), (5, "c"), (7, "a"), (8, "-")]


def test_unlabelled_documents_with_letters_stay(spark):
    docs = documents(spark, [(1, "some text"), (2, "12 !"), (3, None), (4, "текст")])
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (4, None)]


def test_long_texts_are_handed_to_python_a_few_at_a_time(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = documents(spark, [(i, "word " * 20_000) for i in range(200)]).coalesce(1)
    for stage in (pipeline.keep_known_languages, pipeline.drop_near_duplicates, pipeline.replace_secrets,
                  pipeline.pack_sequences):
        spark.conf.unset(setting)
        stage(spark, docs.limit(2), "")
        assert max(r["size"] for r in docs.mapInArrow(measure, "size long").collect()) < 5_000_000
    spark.conf.set(setting, "1m")
    pipeline.replace_secrets(spark, docs, "")
    assert spark.conf.get(setting) == "1m"
    spark.conf.unset(setting)
