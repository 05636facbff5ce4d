"""Sharding by a k-d tree over document metadata.

The tree splits all documents at a weighted median along the metadata
dimension that is widest among them, and goes on within both halves until
every leaf has its share of the bytes.  Shards so hold documents that are
alike in language, source and length, and nearly the same number of bytes.

Every dimension runs from 0 to 65,535.  A length's place is its logarithm.  Named
values follow each other in the order of their hashes, each as wide as its
share of all bytes, so a dimension is wide where large parts of the documents differ.

Medians are found in two passes of a histogram: every dimension is a whole
number below 2**16, followed by 16 bits of the id's hash, so that a value
held by a third of all rows can still be cut anywhere.  Only sums per node and
bin are shuffled.  Everything is a DataFrame operation.

Defined results: a null text counts as empty (size 1); nulls in metadata are a
value of their own; no documents give no rows; fewer documents than shards
leave some shards empty.  Extra columns take no part.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_engine.session import fresh_dir, read_table

BITS = 16
BINS = 1 << BITS
NAMED = ("lang", "source")  # dimensions of named values, where the documents have them
ROWS_A_CHUNK = 5_000        # rows numbered together within a shard


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Rows held by the driver (one for each node of the tree) as a table."""
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def category(column: str) -> Column:
    """A named value's hash, one of 65,536; equal values share one, nulls too."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit("\0"))), F.lit(BINS))


def by_share(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the hashes of ``column`` replaced by places along its dimension."""
    before = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)      # at most 65,536 hashes
    whole = Window.partitionBy()
    places = rows.groupBy(column).agg(F.sum("size").alias("bytes")).select(column, F.floor(
        F.coalesce(F.sum("bytes").over(before), F.lit(0)) / F.sum("bytes").over(whole) * BINS).alias("place"))
    return rows.join(F.broadcast(places), column).drop(column).withColumnRenamed("place", column)


def magnitude(size: Column) -> Column:
    """A length's place along its dimension, by its logarithm (2**40 is at the end)."""
    return F.least(F.lit(BINS - 1), F.floor(F.log2(size) * F.lit(BINS / 40))).cast("long")


def _shown(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return docs.select(
        "doc_id", size.alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        *[category(c).alias(f"_{c}") for c in NAMED if c in docs.columns])


def _placed(shown: DataFrame) -> DataFrame:
    named = [f"_{c}" for c in NAMED if f"_{c}" in shown.columns]
    for c in named:
        shown = by_share(shown, c)
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(BINS))
    places = [F.col(c) for c in named] + [magnitude(F.col("size"))]
    return shown.select("doc_id", "size", "text_crc32", F.array(*[p * BINS + tie for p in places]).alias("keys"),
                        F.lit(0).alias("shard"))


def _cut_at(sums: DataFrame, nodes: DataFrame, before: str | None) -> DataFrame:
    """Per node: the last bin of the left part, whose sum comes nearest to the wanted one.

    With ``before`` the sums continue from that column of ``nodes``; without it, the bin in
    which the wanted sum is reached is returned, and the sum ahead of it.
    """
    up_to = Window.partitionBy("shard").orderBy("bin")      # at most 65,536 bins a node
    run = (sums.join(F.broadcast(nodes), "shard")
           .withColumn("sum", F.sum("bytes").over(up_to) + (F.col(before) if before else F.lit(0))))
    if before is None:
        return (run.where(F.col("sum") >= F.col("wanted")).groupBy("shard")
                .agg(F.min(F.struct("bin", (F.col("sum") - F.col("bytes")).alias("ahead"))).alias("cut"))
                .select("shard", F.col("cut.bin").alias("bin"), F.col("cut.ahead").alias("ahead")))
    cuts = run.select("shard", "bin", F.abs(F.col("sum") - F.col("wanted")).alias("off"))
    whole = nodes.select("shard", F.lit(-1).cast("long").alias("bin"),
                         F.abs(F.col(before) - F.col("wanted")).alias("off"))
    return (cuts.unionByName(whole).groupBy("shard").agg(F.min(F.struct("off", "bin")).alias("cut"))
            .select("shard", F.col("cut.bin").alias("bin")))


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    Give the number of ``shards``, or ``target_bytes`` for shards of about that
    size.  ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shards")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = save(_placed(save(_shown(docs), "shown")), "level-0")
    level = 0
    total, count, dimensions = rows.agg(F.sum("size"), F.count(F.lit(1)), F.max(F.size("keys"))).first()
    if shards is None:
        shards = max(1, math.ceil((total or 0) / target_bytes))
    leaves = {0: shards}    # first shard of every node, and how many it will become
    while count and any(n > 1 for n in leaves.values()):
        level += 1
        stats = rows.groupBy("shard").agg(
            F.sum("size").alias("bytes"),
            *[(F.max(F.col("keys")[d]) - F.min(F.col("keys")[d])).alias(f"width{d}") for d in range(dimensions)])
        found = [{"shard": r["shard"], "dimension": max(range(dimensions), key=lambda d: (r[f"width{d}"], -d)),
                  "wanted": r["bytes"] * (leaves[r["shard"]] // 2) / leaves[r["shard"]], "left": leaves[r["shard"]] // 2}
                 for r in stats.collect() if leaves[r["shard"]] > 1]     # one row per node
        if not found:
            break
        nodes = small_table(spark, found, "shard int, dimension int, wanted double, left int")
        keyed = (rows.join(F.broadcast(nodes), "shard")
                 .select("shard", "size", F.expr("keys[dimension]").alias("key")))
        coarse = keyed.groupBy("shard", F.shiftright("key", BITS).alias("bin")).agg(F.sum("size").alias("bytes"))
        middle = small_table(
            spark, [{"shard": r["shard"], "coarse": r["bin"], "ahead": r["ahead"]}
                    for r in _cut_at(coarse, nodes, None).collect()], "shard int, coarse long, ahead long")
        fine = (keyed.join(F.broadcast(middle), "shard").where(F.shiftright("key", BITS) == F.col("coarse"))
                .groupBy("shard", F.col("key").bitwiseAND(BINS - 1).alias("bin"))
                .agg(F.sum("size").alias("bytes")))
        cuts = _cut_at(fine, nodes.join(middle, "shard"), "ahead").join(middle, "shard").collect()
        cut = small_table(spark, [{"shard": r["shard"], "cut": r["coarse"] * BINS + r["bin"]} for r in cuts],
                          "shard int, cut long")
        split = nodes.join(cut, "shard").select("shard", "dimension", "left", "cut")
        rows = save(rows.join(F.broadcast(split), "shard", "left").withColumn(
            "shard", F.when(F.expr("keys[dimension] > cut"), F.col("shard") + F.col("left"))
            .otherwise(F.col("shard"))).select("doc_id", "size", "text_crc32", "keys", "shard"), f"level-{level}")
        leaves = {k: v for first, n in leaves.items()
                  for k, v in (((first, n // 2), (first + n // 2, n - n // 2)) if n > 1 else ((first, n),))}
    return _numbered(rows, max(1, (count or 0) // (shards * ROWS_A_CHUNK)))


def _numbered(rows: DataFrame, chunks: int) -> DataFrame:
    """Add ``slot``: chunks of a shard are numbered apart and follow each other."""
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("own", own).join(ahead, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ahead") + F.col("own") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
