"""Writing a table in random order as shards: a two-pass external shuffle.

The first pass scatters the rows over buckets that fit in memory, by a seeded
hash.  The second pass shuffles each bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it.  Buckets one after another form a random
order of all rows, and the shards are equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAW = "rows"


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 40,
                          bucket_bytes: int = 16_000_000, seed: int = 17) -> DataFrame:
    """Shuffle ``docs`` and write it to the new folder ``path``; return what is there.

    ``docs`` has doc_id and text; all columns are kept (shard and slot are
    replaced).  The rows are written with shard, from 0, and slot, the place in
    the shard, gapless from 0.  Shards' row counts differ by one at most.  Null
    ids and texts are rows like any other.  Equal rows, seed and
    ``bucket_bytes`` give the same order.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    docs = docs.select(*columns)
    held = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64), F.lit(0))).first()[0]
    buckets = 1 + held // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(buckets))

    # A row for each bucket: where it begins in the order of all rows.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (docs.groupBy(bucket.alias("bucket")).count()
              .select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"),
                      F.sum("count").over(Window.partitionBy(F.lit(1))).alias("total")))

    scattered = (docs.select(bucket.alias("bucket"), F.struct(*columns).alias("row"))
                 .repartition(buckets, "bucket")
                 .sortWithinPartitions("bucket", F.col("row.doc_id"), F.xxhash64("row.text")))
    shuffled = (scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
                .select("bucket", F.shuffle("rows", seed).alias("rows")))
    placed = shuffled.join(begins, "bucket").select(
        "total", F.posexplode("rows").alias("pos", "row"), (F.col("begin") + F.col("pos")).alias("place"))
    sharded = placed.select("row", "total", "place",
                            F.expr(f"cast(place * {shards} div total as int)").alias("shard"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    ordered = sharded.select("row.*", "shard", (F.col("place") - first).alias("slot"))
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(ordered.schema).parquet(path)
    return written.select(*columns, "shard", "slot")
