"""Page classification and URL paths on hand-written paths."""

from __future__ import annotations

import pytest

from clicktrail.functions.urls import url_path
from clicktrail.operators.pages import classify_pages, legacy_page_rules

CASES = [
    ("/overview-summary.html", ("overview-summary", None, None)),
    ("/package-summary.html", ("package-summary", None, None)),
    ("/a/b/package-summary.html", ("package-summary", "a/b", None)),
    ("/a/package-summaryXhtml", ("package-summary", "a", None)),
    ("/a/b/package-tree.html", ("package-tree", "a/b", None)),
    ("/a/b/Foo.html", ("class", "a/b", "Foo")),
    ("/a/Map.Entry.html", ("class", "a", "Map.Entry")),
    ("/a/class-use/Foo.html", ("class", "a/class-use", "Foo")),
    ("/a/package-frame.html", ("class", "a", "package-frame")),
    ("/a/B%20C+D.html", ("class", "a", "B C+D")),
    ("/a/Foo.html?x=1#m", ("class", "a", "Foo")),
    ("/v1.2.html", (None, None, None)),
    ("/", (None, None, None)),
    ("/a/Foo.HTML", (None, None, None)),
    ("/a/bad path.html", (None, None, None)),
    ("/a.html%0A", (None, None, None)),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, "http://h" + p) for i, (p, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, url string")
    return {r["id"]: (r["page_type"], r["java_package"], r["java_type"])
            for r in classify_pages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_page_rules(classified, i):
    assert classified[i] == CASES[i][1], CASES[i][0]


def test_legacy_rules_drop_tree_package(spark):
    df = spark.createDataFrame([("http://h/a/b/package-tree.html",)], "url string")
    row = classify_pages(df, legacy_page_rules()).first()
    assert (row["page_type"], row["java_package"]) == ("package-tree", None)


@pytest.mark.parametrize("url, path", [
    ("http://h/a/B%20C+D.html?x=1#m", "/a/B C+D.html"),
    ("about:blank", None),
    ("http://h", ""),
    ("http://h?q=1", ""),
    ("http://h/%E2%82%AC", "/€"),
    ("http://h/%C3%28", None),          # escapes that are not UTF-8
    ("http://h/%ZZ", None),
    ("http://h/a b", None),
    ("", None),
    (None, None),
    ("http://h/ü", "/ü"),
])
def test_url_path(spark, url, path):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(url_path("url")).first()[0] == path
