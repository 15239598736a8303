"""Text preparation against brute-force versions, on small made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.llm.byte_automaton import compile_patterns, matching_stretches
from clicktrail.llm.exact_search import highest_products
from clicktrail.llm.graph import connected_components
from clicktrail.llm.jaccard_join import part_keys, similar_documents
from clicktrail.llm.language_id import fit_languages, predict_language
from clicktrail.llm.license_scan import find_licenses
from clicktrail.llm.license_texts import license_documents
from clicktrail.llm.nearest_search import nearest_neighbours
from clicktrail.llm.secret_scan import RULES, find_secrets, redact_secrets, spans_of
from clicktrail.llm.sequence_packing import pack_pieces, plan_sequences, token_pieces
from clicktrail.llm.shard_shuffle import write_shuffled_shards
from clicktrail.llm.source_mixing import mix_sources, take_mix
from clicktrail.llm.url_trust import judge_urls

DOCS = "doc_id long, text string, source string, n_shingles int, lang string"


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i), 0, "xx") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def near_copies(seed=1):
    rng = np.random.default_rng(seed)
    texts = [None, "", " \n", "one", "ONE", "one two", "x" * 50_000]
    for size in (10, 11, 19, 20, 21, 30, 60, 300):
        base = [f"w{rng.integers(10_000)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for at in rng.integers(size, size=changes):
                words[at] = f"v{rng.integers(10_000)}"
            texts.append(" ".join(words[:size - changes % 2]))
    return texts


@pytest.mark.parametrize(("width", "percent"), [(1, 90), (3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    texts = near_copies()
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()) for w in words]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = similar_documents(documents(spark, texts), width, percent).select(
        "doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), component[i]) for i in range(len(texts))]


@pytest.mark.parametrize("percent", [80, 90])
def test_only_similar_sets_have_parts_in_common(percent):
    rng = np.random.default_rng(2)
    popular = rng.integers(2**64, size=20_000, dtype=np.uint64)
    keys = []
    for size in rng.integers(20, 400, 300):
        own = np.unique(rng.choice(popular, size))  # texts that share single phrases
        new = rng.integers(2**64, size=len(own) * (100 - percent) // 100, dtype=np.uint64)
        keys.append(np.unique(part_keys(own, percent)))
        near = np.concatenate([own[len(new):], new[:len(new) // 2]])
        if 100 * (len(own) - len(new)) >= percent * (len(own) + len(new) // 2):
            assert len(np.intersect1d(keys[-1], part_keys(near, percent)))
        assert len(np.intersect1d(keys[-1], part_keys(own[len(new):], percent)))
    _, times = np.unique(np.concatenate(keys), return_counts=True)
    assert (times > 1).mean() < 0.001


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (90, 80)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 90: 80, 80: 80}


def test_automaton_agrees_with_regular_expressions():
    patterns = ["a[bc]+d", "x{2,3}y?z", "(no|yes){2}"]
    automaton = compile_patterns([(p, False) for p in patterns])
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(rng.choice(list("abcdxyznoes,"), 30))
        data = np.frombuffer(text.encode(), np.uint8)
        found = matching_stretches(automaton, data, np.array([0, len(data)]), length=5)
        assert bool(found) == any(re.search(p, text) for p in patterns)


def test_secrets_are_found_and_replaced(spark):
    # Secrets made up for the test.
    texts = ["é token = 'abcdef12' x", "secret=token:abcdef", None, "", "pass " + "0" * 24, "AKIA" + "A" * 15]
    spans = [[tuple(s) for s in r["spans"]] for r in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert spans == [[("assign", 2, 19)], [], [], [], [("hex", 5, 29)], []]
    replaced = [r["text"] for r in redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert replaced == ["é [assign]' x", *texts[1:4], "pass [hex]", texts[5]]


def test_licenses(spark):
    texts = ["text\nLicensed under the Apache License, Version 2.0.\nmore", None, "", "a license to chill",
             "Released under the MIT License."]
    found = [[x["license"] for x in r["licenses"]]
             for r in find_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["Apache-2.0"], [], [], [], ["MIT"]]


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join("w" * n) for n in rng.integers(0, 40, 900)] + [None]
    sources = {i: [None, "a", "b"][i % 3] for i in range(901)}
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert len(rows) == 901 and max(r["copies"] for r in rows) <= 3
    for target in {r["target"] for r in rows}:
        taken = sum(r["size"] * r["copies"] for r in rows if r["target"] == target)
        assert abs(taken - target) <= 40
    assert sum({r["target"] for r in rows}) == pytest.approx(sum(r["size"] for r in rows))
    assert mix_sources(documents(spark, [])).count() == 0


def test_taken_rows_keep_all_columns(spark):
    texts = [None, "", *[" ".join("w" * (n % 9 + 1)) for n in range(120)]]
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in range(100)}).selectExpr("*", "doc_id as copies", "'x' as cut")
    docs = docs.unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    expected = Counter()
    for r in mix_sources(docs).collect():
        expected[r["doc_id"]] += r["copies"]
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert Counter(r["doc_id"] for r in taken.collect()) == +expected


def test_similar_documents_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (None, text + " x"), (7, "another text"), (9, "another text"), (None, "alone here"), (9, text)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        [(7, 7), (None, 7), (7, 7), (9, 7), (None, None), (9, 7)])


def test_packing_is_gapless_and_tight(spark, monkeypatch):
    texts = [None, "", "a b c", "word " * 5000, *["some more words " * n for n in range(60)]]
    pieces = token_pieces(documents(spark, texts), capacity=128)
    packed = pack_pieces(pieces, capacity=128).collect()
    assert len(packed) == pieces.count()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in packed) / 128 + 1


def test_tokens_equal_those_of_the_tokenizer_file(spark):
    import os

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Don't  stop\n\n été 123", "<|endoftext|> x", "a b \t",
             "one  <|endoftext|><|endoftext|>\n two <|endoftext"]
    for row in token_pieces(documents(spark, texts)).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 0]


def test_plan_uses_exact_complements():
    plan = plan_sequences({60: 5, 40: 5, 50: 4}, 100)
    assert plan["sequence_id"].max() <= 6


def test_shards_hold_every_row_once(spark, scratch):
    texts = [None, "", *[f"text {i}" for i in range(199)]]
    written = write_shuffled_shards(documents(spark, texts), f"{scratch}/shards", shards=7, bucket_bytes=2000).collect()
    assert sorted((r["doc_id"], zlib.crc32((r["text"] or "").encode())) for r in written) == [
        (i, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    slots = {s: sorted(r["slot"] for r in written if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) and len(v) in (28, 29) for v in slots.values())
    assert [r["doc_id"] for r in written] != sorted(r["doc_id"] for r in written)


def test_vector_searches(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((300, 12))
    vectors[250:] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 12), (302, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scaled = np.floor(vectors * 256).astype(int)
    products = highest_products(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 50):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-int(scaled[i] @ scaled[q]), i))
        expected += [(q, k + 1, i, int(scaled[i] @ scaled[q])) for k, i in enumerate(order[:5])]
    assert list(map(tuple, products)) == expected
    near = nearest_neighbours(table, "vec_id % 50 = 0", lists=8, probed=8).collect()
    hits = 0
    for q in range(0, 300, 50):
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = sorted((i for i in range(300) if i != q), key=lambda i: (distances[i], i))[:10]
        hits += len({r["vec_id"] for r in near if r["query_id"] == q} & set(order))
    assert hits >= 57
    assert highest_products(table.where("vec_id > 299"), "true").count() == 0
    assert nearest_neighbours(table.where("vec_id > 299"), "true").count() == 0


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(9)
    words = {"aa": ["the", "house", "with", "thing"], "bb": ["der", "über", "schön", "nicht"]}
    rows = [(i, " ".join(rng.choice(words[lang], 12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "aa")], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 150"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_language(docs, model).collect()}
    assert all(found[i][0] == ("aa", "bb")[i % 2] for i in range(150, 200))
    assert found[900] == found[901] == ("und", 0.0)


def test_no_language_is_known_without_labels(spark):
    docs = documents(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    found = predict_language(docs, fit_languages(docs)).select("lang_pred", "score").collect()
    assert list(map(tuple, found)) == [("und", 0.0)] * 2


def test_urls_are_judged_by_rules_and_links(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://Bad.net/x?y", ""), (2, "http://a.com/", link("bad.net") + link("b.com")),
             (3, "http://good.org/fr/1", link("b.com")), (4, "http://b.com/p#q", None), (5, None, None), (6, "x", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(table, {"net/": "block", "org/fr/": "allow"}).collect()}
    assert found == {1: ("bad.net", "/x", "net/", "block"), 2: ("a.com", "/", None, "block"),
                     3: ("good.org", "/fr/1", "org/fr/", "allow"), 4: ("b.com", "/p", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_private_keys_are_replaced_whole(spark):
    # Keys made up for the test; é stands before and within to tell characters from bytes.
    body = ["MIIB" + "aB3/" * 15, "q+Z9" * 16, "c2hvcnQ="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = ["é\n" + "\n".join([begin, *body, end]) + "\nafter it",
             "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *body, end, "after it"]),
             '{"key": "' + "\\n".join([begin, *body, end]) + '\\n"}',
             "\r\n".join([begin, *body, "", "cut off before its end"]),
             f"the line {begin} opens a key - é",
             "\n".join([begin, *body, end, "between", begin, *body, end])]
    replaced = [r["text"] for r in redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert replaced == ["é\n[private_key]\nafter it", "[private_key]\nafter it", '{"key": "[private_key]\\n"}',
                        "[private_key]\r\n\r\ncut off before its end", "the line [private_key] opens a key - é",
                        "[private_key]\nbetween\n[private_key]"]


def test_links_to_blocked_hosts_without_pages_count(spark):
    link = '<a href="http://{}">x</a>'.format
    pages = [(1, "http://a.com/", link("never-read.net/x")), (2, "http://b.com/", link("c.com/")),
             (3, "http://c.com/", None), (4, "http://d.com/", link("e.com/bad/1") + link("e.com/bad/2")),
             (5, "http://f.com/", link("g.com/good"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = judge_urls(table, {"net/": "block", "e.com/bad/": "block", "g.com/bad/": "block"}).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}


def test_licenses_within_other_text(spark):
    texts = dict(license_documents())
    gnu = ("This file is part of a tool.\n\n{} is free software; you can redistribute it and/or\nmodify it under the terms of "
           "the GNU {} Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or "
           "(at your option) any later version.\n\nIt comes without any warranty.")
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Works nor")
    cases = [(f"Some title\n\nCopyright 2020 A. Writer\n\n{text}\n\nMore text after it.", name) for name, text in texts.items()]
    cases += [(gnu.format("This program", "General", "2"), "GPL-2.0"), (gnu.format("This library", "Lesser General", "2.1"), "LGPL-2.1"),
              (gnu.format("It", "Lesser General", "3"), "LGPL-3.0"), (gnu.format("It", "Affero General", "3"), "AGPL-3.0"),
              ("/*\n * " + bsd.replace(". ", ".\n * ") + "\n */\nint main() {}", "BSD-3-Clause"),
              ("This project is licensed under the MIT License.", "MIT"), ("SPDX-License-Identifier: ISC", "ISC"),
              ("You may use all of the code here under the terms of the 3-clause BSD licence, if you like.", "BSD-3-Clause"),
              ("The books are under the table of the house", None)]
    found = find_licenses(documents(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [{x["license"] for x in r["licenses"]} for r in found] == [{name} - {None} for _, name in cases]


def test_products_of_large_components_over_several_blocks(spark):
    rng = np.random.default_rng(11)
    vectors = (rng.standard_normal((150, 6)) * 3e6).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5, vectors[5])]
    found = highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0",
                             block_rows=20).orderBy("query_id", "rank").collect()
    whole = [[int(np.floor(x * 256)) for x in v] for v in vectors]
    expected = []
    for q in range(0, 150, 50):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q]
        expected += [(q, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scores)[:5])]
    assert list(map(tuple, found)) == expected


def test_products_beyond_64_bit_sums(spark):
    # The squares exceed 64 bits, but cancel out in the scores.
    rows = [(0, [1e10, 1e10]), (1, [1e10, -1e10]), (2, [3e10, -3e10 + 1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = highest_products(table, "vec_id = 0", k=2, scale=1.0).orderBy("rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 2, 10 ** 10), (0, 2, 1, 0)]


def test_spans_in_a_long_text_with_many_secrets():
    # Secrets made up for the test.
    texts = ["é " * 3, "ü token=abcdef12 x\n" * 20_000, "password: hunter22"]
    spans = spans_of(pa.array(texts), compile_patterns([(r.scan, r.ignore_case) for r in RULES]), RULES)
    assert spans == [[], [(19 * i + 2, 19 * i + 16, "assign") for i in range(20_000)], [(0, 18, "assign")]]
