"""Jobs over the raw hits of a data folder: flags, enrichment and mapping."""

from __future__ import annotations


from ..functions.urls import url_path
from ..operators import mapping, pages, quality, user_agents
from ..sources.tables import read_table
from .ingest import read_hits


def flag_duplicates(spark, folder):
    return quality.flag_duplicates(read_hits(spark, folder)).select("hit_id", "detected_duplicate")


def flag_corruption(spark, folder):
    return quality.flag_corruption(read_hits(spark, folder)).select("hit_id", "detected_corruption")


def flag_first_in_session(spark, folder):
    return quality.flag_first_in_session(read_hits(spark, folder)).select("hit_id",
                                                                         "first_in_session")


def enrich_user_agent(spark, folder):
    enriched = user_agents.enrich_user_agent(read_hits(spark, folder),
                                             read_table(spark, folder, "ua_rules"))
    return enriched.select("hit_id", *["ua_" + a for a in user_agents.ATTRIBUTE_ORDER])


def extract_url_path(spark, folder):
    return read_hits(spark, folder).select("hit_id", url_path("url").alias("path"))


_PAGE_COLUMNS = ["hit_id", "page_type", "java_package", "java_type"]


def apply_mapping_rules(spark, folder):
    rules = pages.load_page_rules(read_table(spark, folder, "page_rules"))
    return pages.classify_pages(read_hits(spark, folder), rules).select(*_PAGE_COLUMNS)


def classify_pages_legacy(spark, folder):
    return pages.classify_pages(read_hits(spark, folder),
                                pages.legacy_page_rules()).select(*_PAGE_COLUMNS)


def classify_top_level_page(spark, folder):
    return pages.pages_of_rule(read_hits(spark, folder), pages.TOP_LEVEL_PAGE).select(*_PAGE_COLUMNS)


def classify_package_summary(spark, folder):
    return pages.pages_of_rule(read_hits(spark, folder),
                               pages.PACKAGE_SUMMARY).select(*_PAGE_COLUMNS)


def classify_package_tree(spark, folder):
    return pages.pages_of_rule(read_hits(spark, folder), pages.PACKAGE_TREE).select(*_PAGE_COLUMNS)


def classify_class_page(spark, folder):
    return pages.pages_of_rule(read_hits(spark, folder), pages.CLASS_PAGE).select(*_PAGE_COLUMNS)


def map_event_fields(spark, folder):
    return mapping.map_event_fields(read_hits(spark, folder))


def mapping_rejects(spark, folder):
    return mapping.mapping_rejects(read_hits(spark, folder))
