"""The manifest against a plain tree built in memory, and proofs that notice every change."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from registry_engine.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, address string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node of a list of digests, and every one's path of (left, right) upwards."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            run = nodes[at[i] // 16 * 16:][:16]
            way.append(("".join(run[:at[i] % 16]), "".join(run[at[i] % 16 + 1:])))
            at[i] //= 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected(rows) -> dict[int, tuple]:
    found = {}
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        by_source[s].sort(key=lambda r: r.doc_id)
        trees[s] = plain_tree([leaf_of(r, r.text) for r in by_source[s]])
    root, tops = plain_tree([trees[s][0] for s in names])
    for s, top in zip(names, tops):
        for r, way in zip(by_source[s], trees[s][1]):
            way = way + top
            text = r.text
            if text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(r, text)
            for left, right in way:
                node = sha(left, node, right)
            found[r.doc_id] = (leaf_of(r, r.text), trees[s][0], root, sha(*[a + b for a, b in way]), node, node == root)
    return found


@pytest.mark.parametrize("count,sources", [(1, 1), (2, 1), (16, 1), (17, 1), (40, 40), (700, 3), (300, 19)])
def test_manifest_equals_a_plain_tree(spark, tmp_path, count, sources):
    rows = [(i * 7 - 50, [f"Text {i} ÀB", "", None, "A"][i % 4 if i % 5 else 0], "en" if i % 3 else None,
             None if i % sources == 0 else f"s{i % sources}é" if i % 3 and sources > 3 else f"S{i % sources}",
             None if i % 9 == 8 else i, "clash") for i in range(count)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)
             for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(docs.collect())


def test_requested_proofs_and_repeated_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs).unionByName(odd_docs.select(
        (F.col("doc_id") % 2).alias("doc_id"), *odd_docs.columns[1:])).withColumn("n_chars", F.length("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest({c: F.col(c) for c in manifest.FIELDS}).alias("leaf"))
    made = manifest.build_manifest(leaves)
    for asked in (None, made.leaves.where("doc_id = 7"), made.leaves.where("false")):
        rows = manifest.proofs(made, asked).select(manifest.fold(F.col("leaf"), F.col("path")).alias("top")).collect()
        assert len(rows) == (24 if asked is None else asked.count()) and {r.top for r in rows} <= {made.root}
    empty = manifest.build_manifest(no_docs.select("doc_id", "source", F.lit("").alias("leaf")))
    assert empty.root is None and manifest.proofs(empty).count() == 0


def test_ways_to_the_leaves_are_never_broadcast(spark):
    leaves = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.proofs(manifest.build_manifest(leaves))
    assert found.count() == 5000
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
