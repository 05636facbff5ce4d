"""A content-addressed manifest of a document collection, with a proof for every document.

Every document is a leaf: the sha256 of its fields.  The leaves of a source, in
the order of their ids, are hashed together in runs of 16 until one node is
left, and so are the sources' nodes, up to one root.  The root names the whole
collection; a changed letter anywhere gives another root.

The tree is stored as records of a digest and its children's digests.  A leaf's
address is its source's number and its own number within the source, both in
hexadecimal digits, so each digit says which child to take on the way down from
the root.  Proofs are made on that way: all requests below a node descend
together, the children not taken are gathered as the path's segments, and the
path is turned round at the end.  A proof is checked by hashing the leaf upwards
through its path, which must give the root.

Defined results: a null field counts as ``-``; an empty text differs from a null
one; documents that share an id follow each other by their digests; a single
document is its own root and has an empty path; no documents give no rows.  Extra
columns take no part.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_engine.session import fresh_dir, read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16                          # children of a node: one hexadecimal digit
PARTITION_BITS = 33                 # monotonically_increasing_id numbers the rows of a partition below them
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal sha256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """The digest of a document's fields, each with its length ahead of it."""
    shown = [columns[c].cast("string") for c in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in shown])


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order, saved at ``path``.

    The rows are sorted in ranges; a range's numbers start where the ranges before it end.
    """
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    saved = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", PARTITION_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)      # one row a partition
    ahead = saved.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    return (saved.join(F.broadcast(ahead), "part")
            .withColumn("place", F.col("ahead") + F.col("at").bitwiseAND((1 << PARTITION_BITS) - 1))
            .drop("at", "part", "ahead"))


def digits(count: Column) -> Column:
    """How many hexadecimal digits number ``count`` things from 0; none are needed for one."""
    return F.when(count <= 1, 0).otherwise(F.length(F.hex(count - 1)))


def number_text(number: Column, width: Column) -> Column:
    """A number in ``width`` hexadecimal digits."""
    return F.when(width == 0, "").otherwise(F.lpad(F.hex(number), width, "0"))


@dataclass
class Manifest:
    """Where a collection's leaves and records are stored."""

    leaves: DataFrame               # address, leaf and the columns kept with it
    folder: str                     # one folder of records for every length of address
    longest: int                    # digits of the longest address
    source_digits: int
    root: str | None

    def records(self, length: int) -> DataFrame:
        """``(address, digest, children, inner)`` of the nodes whose address has ``length`` digits.

        ``inner`` tells whether any child has a record too; the other records hold leaves alone.
        """
        return self.leaves.sparkSession.read.parquet(f"{self.folder}/records-{length}")


def build_manifest(leaves: DataFrame, folder: str | None = None) -> Manifest:
    """Store the tree over ``leaves``: ``doc_id``, ``source``, ``leaf`` and any columns to keep."""
    spark = leaves.sparkSession
    folder = folder or fresh_dir(spark, "manifest")
    placed = numbered(leaves, ["source", "doc_id", "leaf"], f"{folder}/ordered")
    sources = numbered(placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")),
                       ["source"], f"{folder}/sources").withColumnRenamed("place", "number")
    source_digits = sources.agg(digits(F.count(F.lit(1)))).first()[0]
    own = sources.select(F.col("source").alias("own"), "first", "number", digits(F.col("n")).alias("wide"))
    (placed.join(own, F.col("source").eqNullSafe(F.col("own")))
     .withColumn("address", F.concat(number_text(F.col("number"), F.lit(source_digits)),
                                     number_text(F.col("place") - F.col("first"), F.col("wide"))))
     .drop("place", "own", "first", "number", "wide").write.parquet(f"{folder}/leaves"))
    addressed = spark.read.parquet(f"{folder}/leaves")
    longest = addressed.agg(F.max(F.length("address"))).first()[0] or 0
    made = Manifest(addressed, folder, longest, source_digits, None)
    nodes = None
    for length in range(longest, -1, -1):
        here = addressed.where(F.length("address") == length).select("address", F.col("leaf").alias("digest"),
                                                                        F.lit(False).alias("inner"))
        if nodes is not None:
            here = here.unionByName(nodes.select("address", "digest", F.lit(True).alias("inner")))
        if length == 0:
            found = here.first()
            made.root = found and found["digest"]
            break
        (here.groupBy(F.substring("address", 1, length - 1).alias("address"))       # at most 16 rows a group
         .agg(F.sort_array(F.collect_list(F.struct(F.substring("address", length, 1).alias("digit"),
                                                   "digest"))).alias("children"), F.bool_or("inner").alias("inner"))
         .select("address", F.col("children.digest").alias("children"), "inner")
         .withColumn("digest", digest(F.array_join("children", "")))
         .write.parquet(f"{folder}/records-{length - 1}"))
        nodes = made.records(length - 1)
    return made


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The rows of ``manifest.leaves`` in ``requests`` (default: all) with ``path`` and ``subroot``.

    ``path`` lists, from the leaf up to the root, the digests left and right of the way.
    Only the last step is taken leaf by leaf, beside the record that holds the leaf.
    """
    asked = manifest.leaves if requests is None else requests
    asked = asked.withColumn("above", F.expr("substring(address, 1, length(address) - 1)"))
    spark = asked.sparkSession
    steps = "array<struct<left:string,right:string>>"
    if not manifest.longest:        # a single document, or none
        return asked.select("*", F.array().cast(steps).alias("path"), F.col("leaf").alias("subroot")).drop("above")
    level = spark.range(1).select(F.lit("").alias("above"), F.lit(manifest.root).alias("digest"),
                                  F.array().cast(steps).alias("way"), F.lit(None).cast("string").alias("source_node"))
    folder = fresh_dir(spark, "proofs")
    for length in range(manifest.longest):
        if length == manifest.source_digits:
            level = level.withColumn("source_node", F.col("digest"))
        if requests is not None:
            level = level.join(asked.select(F.substring("above", 1, length).alias("above")).distinct(),
                               "above", "left_semi")
        # Equal subtrees are one record.  Leaves that lie higher than others have none.
        store = manifest.records(length).select("digest", "children", "inner").dropDuplicates(["digest"])
        # Ways are far larger than their estimates, so they are merged and never sent to every executor.
        # Saved, a level is worked out once for its leaves and for all levels below it.
        level.hint("merge").join(store, "digest").drop("digest").write.parquet(f"{folder}/length={length}")
        level = (spark.read.parquet(f"{folder}/length={length}").where("inner")
                 .select("*", F.posexplode("children").alias("digit", "digest"))
                 .select(F.concat("above", F.hex("digit")).alias("above"), "digest", "source_node",
                         F.concat("way", F.array(step(F.col("digit")))).alias("way")))
    reached = spark.read.parquet(folder).drop("inner", "length")
    last = step(F.conv(F.right("address", F.lit(1)), 16, 10).cast("int"))
    return (asked.join(reached.hint("merge"), "above")
            .withColumn("path", F.reverse(F.concat("way", F.array(last))))
            .withColumn("subroot", F.coalesce("source_node", "leaf"))
            .drop("above", "way", "children", "source_node"))


def step(digit: Column) -> Column:
    """The children of a record on both sides of the one that is taken."""
    return F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice("children", digit + 2, F.lit(WIDTH)), "").alias("right"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives when it is hashed upwards through its path."""
    return F.aggregate(path, leaf, lambda node, at: digest(at["left"], node, at["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all other nodes on a path, from the leaf's neighbours to the root's children."""
    return digest(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, proof and check against the root, some of them tampered with.

    Tampering lower-cases the letters A to Z of the text of the documents whose id
    has a crc32 that 5 divides; such a document is verified only if it had none.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = {c: F.col(c) for c in FIELDS}
    lowered = fields | {"text": F.translate("text", UPPER, UPPER.lower())}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    manifest = build_manifest(docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"),
                                          F.when(tampered, leaf_digest(lowered)).alias("shown")))
    folded = fold(F.coalesce("shown", "leaf"), F.col("path"))
    return (proofs(manifest).select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
                          siblings_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
