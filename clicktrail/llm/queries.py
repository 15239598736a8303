"""The operators applied to the tables of a data folder, as (spark, folder) jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_folder
from ..sources.tables import read_table
from .centroid_clustering import cluster_vectors
from .chat_formatting import fingerprint_conversations, format_turns, read_turns
from .exact_search import highest_products
from .jaccard_join import similar_documents
from .language_id import fit_languages, held_out, predict_language
from .license_scan import find_licenses
from .nearest_search import nearest_neighbours
from .secret_scan import BASE_RULES, find_secrets
from .sequence_packing import pack_pieces, token_pieces
from .shard_shuffle import LAW, write_shuffled_shards
from .source_mixing import mix_sources
from .target_resampling import draw_like_target
from .url_trust import judge_urls

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and by the links between hosts."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order as 40 shards, and list what was written."""
    docs = read_table(spark, folder, "documents")
    written = write_shuffled_shards(docs, new_work_folder(spark, "shards"), shards=40)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit(LAW).alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 2048."""
    pieces = token_pieces(read_table(spark, folder, "documents"), capacity=2048)
    digest = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digest, capacity=2048)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them is kept out of the training."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document by kind, and list their spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [r.kind for r in BASE_RULES]
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector with all others."""
    return highest_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10)


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document states most clearly, with all its licence statements."""
    found = find_licenses(read_table(spark, folder, "documents"))
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["dice"], x["license"])))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), "licenses")


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts, and draw a quarter of them."""
    return draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 16 centroids, with the clusters' inertia."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    rows = found.rows.checkpoint()
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    clusters = spark.createDataFrame(
        [(j, inertia.get(j), sum(inertia.values()), ",".join(map(str, c))) for j, c in enumerate(found.centroids)],
        "cluster int, cluster_inertia long, inertia long, components string")
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and return a digest of each."""
    return fingerprint_conversations(read_turns(format_turns(conversations)))
