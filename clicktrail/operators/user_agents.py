"""User-agent enrichment by ordered rules.

The first rule (ascending ``rule_order``) whose pattern is found anywhere in
the user-agent text gives the literal name, family, vendor, type, device
category, OS family and OS vendor.  The version is group 1 of the rule's
version pattern, the OS version group 1 of its OS version pattern with ``_``
turned into ``.``; each is null when its pattern is null or not found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.tables import collect_config
from .rules import first_match_index, pick

# Output attribute -> rule-table column holding its literal.
LITERAL_ATTRIBUTES = {
    "name": "name",
    "family": "family",
    "vendor": "vendor",
    "type": "ua_type",
    "device_category": "device_category",
    "os_family": "os_family",
    "os_vendor": "os_vendor",
}
ATTRIBUTE_ORDER = ["name", "family", "vendor", "type", "version", "device_category",
                   "os_family", "os_version", "os_vendor"]
# Attribute -> event record field.
EVENT_FIELD_NAMES = {
    "name": "userAgentName", "family": "userAgentFamily", "vendor": "userAgentVendor",
    "type": "userAgentType", "version": "userAgentVersion",
    "device_category": "userAgentDeviceCategory", "os_family": "userAgentOsFamily",
    "os_version": "userAgentOsVersion", "os_vendor": "userAgentOsVendor",
}


def load_ua_rules(ua_rules: DataFrame) -> list[dict]:
    """The rule table as a list of dicts in ascending rule order."""
    rows = collect_config(ua_rules.orderBy("rule_order"), "ua_rules")
    return [r.asDict() for r in rows]


def _group1(text: Column, pattern: str | None) -> Column | None:
    if pattern is None:
        return None
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def user_agent_columns(ua: Column, rule_index: Column, rules: list[dict]) -> dict[str, Column]:
    """Column expressions for the nine attributes of user-agent text ``ua``,
    given the index of its first matching rule."""
    out: dict[str, Column] = {}
    for attr, source in LITERAL_ATTRIBUTES.items():
        out[attr] = pick(rule_index, [None if r[source] is None else F.lit(r[source])
                                      for r in rules])
    out["version"] = pick(rule_index, [_group1(ua, r["version_pattern"]) for r in rules])
    os_versions = []
    for r in rules:
        g = _group1(ua, r["os_version_pattern"])
        os_versions.append(None if g is None else F.replace(g, F.lit("_"), F.lit(".")))
    out["os_version"] = pick(rule_index, os_versions)
    return {k: out[k].cast("string") for k in ATTRIBUTE_ORDER}


def enrich_user_agent(hits: DataFrame, ua_rules: DataFrame, ua_col: str = "user_agent",
                      prefix: str = "ua_") -> DataFrame:
    """Add the nine user-agent attributes as ``<prefix><attribute>`` columns.

    The rule index is bound to a column first so the rule chain runs once per
    row and the nine attributes only look it up.
    """
    rules = load_ua_rules(ua_rules)
    index = first_match_index(F.col(ua_col), [r["pattern"] for r in rules])
    staged = hits.withColumn("_ua_rule", index)
    cols = user_agent_columns(F.col(ua_col), F.col("_ua_rule"), rules)
    return staged.select("*", *[c.alias(prefix + k) for k, c in cols.items()]).drop("_ua_rule")
