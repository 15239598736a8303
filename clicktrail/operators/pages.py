"""Page classification of documentation URLs by ordered path rules.

Rules match the decoded URL path as a whole (case-sensitive, no match before
a trailing newline).  The first matching rule decides the page type (a
literal or a capture group), the Java package and the Java type (capture
groups).  No match, or no path, leaves all three null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.urls import url_path
from ..sources.tables import collect_config
from .rules import first_match_index, pick, whole_match


@dataclass(frozen=True)
class PageRule:
    pattern: str
    page_type: str | None = None
    page_type_group: int | None = None
    package_group: int | None = None
    type_group: int | None = None


# The documentation site's four page rules, in the order they apply:
# top-level pages, package summaries, package trees, then class pages.
DEFAULT_PAGE_RULES = [
    PageRule(r"^/([^/\.]+)\.html$", page_type_group=1),
    PageRule(r"^/(.+?)/package-summary.html$", page_type="package-summary", package_group=1),
    PageRule(r"^/(.+)/package-tree\.html$", page_type="package-tree", package_group=1),
    PageRule(r"^/(.+)/(.+)\.html$", page_type="class", package_group=1, type_group=2),
]
TOP_LEVEL_PAGE, PACKAGE_SUMMARY, PACKAGE_TREE, CLASS_PAGE = range(4)


def legacy_page_rules() -> list[PageRule]:
    """The rules as the original mapping applied them.

    Its package-tree rule read the package from the package-summary matcher,
    which cannot have matched at that point, so tree pages get no package.
    """
    rules = list(DEFAULT_PAGE_RULES)
    tree = rules[PACKAGE_TREE]
    rules[PACKAGE_TREE] = PageRule(tree.pattern, page_type=tree.page_type)
    return rules


def load_page_rules(page_rules: DataFrame) -> list[PageRule]:
    """Rules from a rule table, in ascending ``rule_order``."""
    rows = collect_config(page_rules.orderBy("rule_order"), "page_rules")
    return [PageRule(r["pattern"], r["page_type"], r["page_type_group"], r["package_group"],
                     r["type_group"]) for r in rows]


def _group(path: Column, pattern: str, g: int | None) -> Column | None:
    return None if g is None else F.regexp_extract(path, pattern, g)


def page_columns(path: Column, rule_index: Column, rules: list[PageRule]) -> dict[str, Column]:
    """page_type, java_package and java_type for a path and its first rule."""
    pats = [whole_match(r.pattern) for r in rules]
    page_type = []
    for r, p in zip(rules, pats):
        page_type.append(F.lit(r.page_type) if r.page_type is not None
                         else _group(path, p, r.page_type_group))
    return {
        "page_type": pick(rule_index, page_type).cast("string"),
        "java_package": pick(rule_index, [_group(path, p, r.package_group)
                                          for r, p in zip(rules, pats)]).cast("string"),
        "java_type": pick(rule_index, [_group(path, p, r.type_group)
                                       for r, p in zip(rules, pats)]).cast("string"),
    }


def classify_pages(hits: DataFrame, rules: list[PageRule] | None = None, url_col: str = "url",
                   keep_rule_index: bool = False) -> DataFrame:
    """Add page_type, java_package and java_type from the first matching rule.

    The decoded path and the rule index are bound to columns first, so the
    URL is decoded once and matched against the rules once per row.
    """
    rules = DEFAULT_PAGE_RULES if rules is None else rules
    staged = hits.withColumn("_path", url_path(url_col))
    staged = staged.withColumn(
        "_page_rule", first_match_index(F.col("_path"), [whole_match(r.pattern) for r in rules]))
    cols = page_columns(F.col("_path"), F.col("_page_rule"), rules)
    out = staged.select("*", *[c.alias(k) for k, c in cols.items()]).drop("_path")
    return out if keep_rule_index else out.drop("_page_rule")


def pages_of_rule(hits: DataFrame, rule: int, rules: list[PageRule] | None = None,
                  url_col: str = "url") -> DataFrame:
    """Hits whose first matching rule is ``rule``, with their classification."""
    out = classify_pages(hits, rules, url_col, keep_rule_index=True)
    return out.where(F.col("_page_rule") == rule).drop("_page_rule")
