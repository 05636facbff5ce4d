"""Removal of repeated passages by winnowing.

A run is ``RUN_WORDS`` words in a row, wherever they stand in their lines and
sentences.  Of any ``WINDOW_WORDS`` words in a row, the one with the smallest hash
begins a fingerprint, the run that starts there, so any two texts that share a
passage of the two lengths together share a fingerprint in it (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003).  A fingerprint met elsewhere is matched
with its first occurrence, by ``doc_id`` and place.  Fingerprints of one passage
overlap or touch, so they join to one match, which grows word by word at both of
its ends.  The first occurrence stays; later ones of ``LEAST_WORDS`` words or more are
deleted.

Everything is a DataFrame operation.  A run met many times is compared with
its first occurrence only, found by a partial aggregation, so the work grows
with the text and not with the square of a group of copies.

Defined results: every row stays, at worst with an empty text; null and empty
texts, and rows whose ``doc_id`` is null or not unique, are unchanged; shorter
repeats stay; words that repeat without a break stay once; the blanks after a
deleted word go with it; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_engine.session import fresh_dir, read_table

RUN_WORDS = 14                  # not fewer than WINDOW_WORDS, or a passage's fingerprints could leave gaps
WINDOW_WORDS = 14
LEAST_WORDS = 20
BROADCAST_CUTS = 2_000_000      # places or deletions (32 bytes each) sent to every executor, at most
_BLANKS = " \t\n\r\f\x0b"
_PLACE_BITS = (1 << 28) - 1     # of a run's order: its place, below 36 bits of its hash


def units(text: Column) -> Column:
    """The text's words, which keep the blanks after them: joined they are the text."""
    return F.split(text, r"(?<=\s)(?=\S)")


def _words(text: Column) -> Column:
    """The text's units without their blanks."""
    return F.split(F.rtrim(text, F.lit(_BLANKS)), r"\s+")


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, run)``: the hashes of the chosen runs and the places of their first words."""
    found = (docs.where(F.col("doc_id").isNotNull() & (F.col("text") != ""))
             .select("doc_id", F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)).alias("words")))
    begins = F.slice("words", F.lit(1), F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(0)))
    ordered = F.transform(begins, lambda word, at: word.bitwiseAND(~_PLACE_BITS).bitwiseOR(at.cast("long")))
    # One row per window: Spark compiles expressions on rows, but interprets functions of array elements.
    windows = (found.select("doc_id", "words", ordered.alias("ordered"))
               .select("*", F.explode(F.sequence(F.lit(0), F.size("ordered"))).alias("begin")))
    least = F.array_min(F.slice("ordered", F.col("begin") + 1, F.lit(WINDOW_WORDS)))
    # A window's least word is new if it is the last one, or if the word just left behind was less.
    left = F.coalesce(F.get("ordered", F.col("begin") - 1), F.lit(-1 << 63))
    last = F.get("ordered", F.col("begin") + WINDOW_WORDS - 1)
    # Without coalesce, Spark would also test "ordered" for null, and split every text again for that.
    return (windows.where(F.coalesce(F.least(left, last) <= least, F.lit(False)))
            .select("doc_id", "words", least.bitwiseAND(_PLACE_BITS).cast("int").alias("at"))
            .select("doc_id", "at", F.xxhash64(F.slice("words", F.col("at") + 1, F.lit(RUN_WORDS))).alias("run")))


def _bounded(small: DataFrame, size: int) -> DataFrame:
    """``small``, sent to every executor if its ``size`` allows it."""
    return F.broadcast(small) if size <= BROADCAST_CUTS else small


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(doc, at, before, after)``: the words around the runs at ``places (doc, at)``, nearest first."""
    edge = WINDOW_WORDS - 1
    asked = places.groupBy("doc").agg(F.collect_set("at").alias("places"))       # at most a document's words
    return (docs.join(_bounded(asked, places.count()), F.col("doc_id") == F.col("doc"))
            .select("doc", "places", _words(F.col("text")).alias("words"))
            .select("doc", "words", F.explode("places").alias("at"))
            .select("doc", "at",
                    F.reverse(F.slice("words", F.greatest(F.col("at") - edge, F.lit(0)) + 1,
                                      F.least("at", F.lit(edge)))).alias("before"),
                    F.slice("words", F.col("at") + RUN_WORDS + 1, F.lit(edge)).alias("after")))


def _numbered_spans(spans: DataFrame) -> DataFrame:
    """``spans (doc_id, pos, end)`` with ``cut``: one number for all that overlap or touch."""
    until = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    opens = (F.col("pos") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int")
    return spans.withColumn("opens", opens).withColumn("cut", F.sum("opens").over(until)).drop("opens")


def _shared(own: str, other: Column) -> Column:
    """How many values two arrays have in common from their beginning on."""
    same = F.zip_with(own, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    return F.when(differs == 0, F.size(own)).otherwise(differs - 1)


def repeated_units(docs: DataFrame) -> DataFrame:
    """``(doc_id, cuts)`` for documents with deletions.

    A cut ``(gap, length)`` leaves ``gap`` units after the cut before it and deletes ``length``.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "runs")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Read back, a join has shuffles of its own, which Spark can split at a run met very often.
    chosen = save(_fingerprints(docs), "chosen")
    place = F.struct(F.col("doc_id").alias("doc"), "at")
    first = save(chosen.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").drop("n"), "first")
    later = (chosen.join(first, "run").where(place > F.col("first"))
             .select("doc_id", F.col("at").alias("pos"), (F.col("at") + RUN_WORDS).alias("end"), "first"))
    matches = save(_numbered_spans(later).groupBy("doc_id", "cut").agg(
        F.min(F.struct("pos", "first")).alias("left"), F.max(F.struct("pos", "first")).alias("right")), "matches")
    ends = matches.select("doc_id", "cut", F.inline(F.array(
        *[F.struct(F.lit(side == "left").alias("is_left"), F.col(side)["pos"].alias("own"),
                   F.col(side)["first"].alias("first")) for side in ("left", "right")])))
    places = save(ends.select(F.inline(F.array(F.struct(F.col("doc_id").alias("doc"), F.col("own").alias("at")),
                                               F.col("first")))).distinct(), "places")
    around = save(_surroundings(docs, places), "around")
    words = F.when(F.col("is_left"), F.col("before")).otherwise(F.col("after"))
    grown = (ends.join(around.withColumnsRenamed({"doc": "doc_id", "at": "own"}), ["doc_id", "own"])
             .select("doc_id", "cut", "is_left", "own", "first", words.alias("own_words"))
             .join(around.select(F.struct("doc", "at").alias("first"), "before", "after"), "first")
             .select("doc_id", "cut", "is_left", "own", _shared("own_words", words).alias("more")))
    spans = (grown.groupBy("doc_id", "cut").agg(
        F.max(F.when(F.col("is_left"), F.col("own") - F.col("more"))).alias("pos"),
        F.max(F.when(~F.col("is_left"), F.col("own") + RUN_WORDS + F.col("more"))).alias("end")).drop("cut"))
    cuts = (_numbered_spans(spans).groupBy("doc_id", "cut").agg(F.min("pos").alias("pos"), F.max("end").alias("end"))
            .where(F.col("end") - F.col("pos") >= LEAST_WORDS))
    gap = F.col("pos") - F.coalesce(F.lag("end").over(Window.partitionBy("doc_id").orderBy("pos")), F.lit(0))
    twice = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = (cuts.select("doc_id", F.struct("pos", gap.alias("gap"), (F.col("end") - F.col("pos")).alias("length"))
                         .alias("cut"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
             .join(twice, "doc_id", "left_anti"))
    found.write.parquet(f"{folder}/cuts")
    return spark.read.parquet(f"{folder}/cuts")


def remove_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without later repeats, and with ``removed_units`` (replaced where it exists)."""
    keep = [c for c in docs.columns if c != "removed_units"]
    name = "cuts" + "_" * sum(len(c) for c in keep)         # no column of the documents
    cuts = repeated_units(docs.select("doc_id", "text")).withColumnRenamed("cuts", name)
    total = cuts.agg(F.sum(F.size(name) + 1)).first()[0] or 0
    # Few deletions go to the texts; otherwise the texts are shuffled to them.
    found = docs.select(*keep).join(_bounded(cuts, total), "doc_id", "left")
    dead = F.flatten(F.transform(name, lambda c: F.concat(
        F.array_repeat(F.lit(False), c["gap"]), F.array_repeat(F.lit(True), c["length"]))))
    left = F.array_join(F.zip_with(units(F.col("text")), dead, lambda unit, gone: F.when(gone, "").otherwise(unit)), "")
    removed = F.aggregate(name, F.lit(0), lambda n, c: n + c["length"])
    return found.select(*[F.when(F.col(name).isNull(), F.col("text")).otherwise(left).alias("text")
                          if c == "text" else F.col(c) for c in keep], F.coalesce(removed, F.lit(0)).alias("removed_units"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, text, removed_units)`` for every document."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def cut_repeated_runs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without later repeats, columns unchanged; ``n_chars`` follows the text."""
    found = remove_repeated_runs(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
