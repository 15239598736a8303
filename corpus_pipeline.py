"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder).  ``run`` writes what a stage
returns as Parquet in the shared work folder and reads it again for the next
one, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.graph import broadcast_if_small, join_to_least
from clicktrail.llm.jaccard_join import group_similar, row_key
from clicktrail.llm.language_id import UNDETERMINED, fit_languages, predict_language
from clicktrail.llm.secret_scan import redact_secrets
from clicktrail.llm.sequence_packing import join_sequences, pack_pieces, token_pieces
from clicktrail.llm.source_mixing import take_mix
from clicktrail.session import hand_over_small_batches, new_work_folder
from clicktrail.sources.tables import read_table

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a clear language; set lang to the language found.

    If no document has a lang to learn from, all that have letters stay as they are.
    """
    hand_over_small_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (5 words, 0.8).

    It is the one with the smallest id; rows without an id come last, and a hash of
    the text decides between equal ids.  Of rows with the same id and text, one stays.
    """
    hand_over_small_batches(spark)
    groups = group_similar(docs, width=5, percent=80).select("row_key", "component", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("place"))
    copies = join_to_least(groups.where("component is not null"), "component", "place").where("place != least")
    copies = broadcast_if_small(copies.select(F.col("row_key").alias("copied")).distinct())
    kept = docs.join(copies, row_key() == copies["copied"], "left_anti")

    repeated = groups.groupBy("row_key").count().where("count > 1").select(F.col("row_key").alias("copied"))
    repeated = broadcast_if_small(repeated.join(copies, "copied", "left_anti"))
    if repeated.isEmpty():
        return kept
    # Only repeated rows are gathered, so that the other texts needn't be moved.
    several = kept.join(repeated, row_key() == repeated["copied"], "left_semi")
    one = several.groupBy(row_key().alias("key")).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(repeated, row_key() == repeated["copied"], "left_anti").unionByName(one)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind, and count the characters anew."""
    hand_over_small_batches(spark)
    return redact_secrets(docs).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return take_mix(docs, weights=(5, 2, 1), most_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Join the documents' tokens to training sequences of at most 2048."""
    hand_over_small_batches(spark)
    pieces = token_pieces(docs, capacity=2048, id_bytes=2)  # ids below 65,536 take half the space
    return join_sequences(pack_pieces(pieces, capacity=2048), id_bytes=2)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", replace_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
