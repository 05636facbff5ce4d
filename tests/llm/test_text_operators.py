"""Text operators against brute force, round trips, held-out labels and odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from registry_engine.llm import (decontaminate, language, near_copies, neighbours, pieces, quality,
                                 repeated_runs, shards, token_files, toxicity)


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")


# Encoders ---------------------------------------------------------------------

def odd_texts(count: int) -> list[str]:
    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "漢", "😀", "▁", "'s", "!!", "1", "\x00", "abab", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(count)] + ["a" * 3000, " " * 501]


def test_pieces_equal_the_library(spark, odd_docs, no_docs):
    import sentencepiece

    file = pieces.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = table(spark, odd_texts(300), 100).unionByName(odd_docs.select("doc_id", "text"))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    found = pieces.encode_documents(docs, file, decoded=True).collect()
    assert len(found) == len(text)
    for row in found:
        ids = library.encode(text[row.doc_id])
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert pieces.document_digests(no_docs, file).count() == 0


def test_token_files_give_back_every_id(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    file = pieces.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    docs = table(spark, odd_texts(300), 100).unionByName(odd_docs.select("doc_id", "text"))
    folder = str(tmp_path / "tokens")
    found = {r.doc_id: r for r in token_files.read_documents(
        token_files.write_token_files(docs, file, folder, length=64), folder).collect()}
    start = 0
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert found[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    name = next(f for f in os.listdir(folder) if f.endswith(".tokens.arrow"))
    batch = pa.ipc.open_file(pa.memory_map(f"{folder}/{name}")).get_batch(0)
    assert batch.schema.field("ids").type == pa.list_(pa.uint16(), 64)
    empty = str(tmp_path / "none")
    assert token_files.read_documents(token_files.write_token_files(no_docs, file, empty), empty).count() == 0


# Classifiers ------------------------------------------------------------------

@pytest.mark.parametrize("module", [quality, toxicity])
def test_models_learn_a_marker_and_take_odd_rows(spark, prose, odd_docs, no_docs, module):
    texts = [prose(i, 60) + (" grok!!" if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, mark int")
    fit = quality.fit_quality if module is quality else toxicity.fit_toxicity
    model = fit(docs, labels, "mark")
    held_out = quality.score_texts(docs.where("doc_id >= 300"), model, ["doc_id"]).collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.95
    odd = quality.score_texts(odd_docs, model, ["doc_id", "score"]).collect()     # a clashing column is replaced
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)
    unlearned = fit(docs, labels.limit(0), "mark")
    assert all(r.score == 0.5 for r in quality.score_texts(docs.limit(3), unlearned, ["doc_id"]).collect())
    assert quality.score_texts(no_docs, model, ["doc_id"]).count() == 0


def test_languages_are_told_apart_and_odd_rows_are_unknown(spark, prose, odd_docs, no_docs):
    stems = {"aa": "ba de fi go lu ma", "bb": "sch ung ver cht ein tz", "cc": "eau oux tre ça lle oi"}
    rows = [(i, prose(i, 80, stems[k]), k) for i, k in enumerate(list(stems) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 90"))
    found = language.predict_languages(docs.where("doc_id >= 90"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(odd_docs, model).collect()}
    assert [odd[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and odd[5] in stems
    unlearned = language.fit_languages(no_docs)
    assert {r.lang_pred for r in language.predict_languages(docs.limit(2), unlearned).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark, prose):
    """More languages than are held at once; each has syllables of its own, made up for the test."""
    letters = "bcdfghjklmnpqrstvwxz"
    stems = [f"{a}a{b} {b}o{a} {a}{b}i {b}u{a}e" for a in letters for b in letters if a < b][:language.LANGUAGE_BLOCK - 10]
    stems += [" ".join(x[::-1] for x in s.upper().replace("A", "é").split()) + " ñ" for s in stems[:30]]
    rows = [(2 * i + k, prose(2 * i + k, 60, s), f"l{i:03}") for i, s in enumerate(stems) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    assert len(model.languages) == len(stems) > language.LANGUAGE_BLOCK
    found = language.predict_languages(docs.where("doc_id % 2 = 1"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_short_texts_with_letters_are_kept(spark, prose):
    stems = {"aa": "ba de fi go lu ma", "bb": "sch ung ver cht ein tz", "cc": "eau oux tre ça lle oi"}
    texts = [prose(i, 80, s) for i, s in enumerate([*stems.values()] * 20)]
    rows = [(i, t, [*stems][i % 3]) for i, t in enumerate(texts)]
    rows += [(100, "x", None), (101, "Ok ok!", None), (102, "ba", None), (103, "12 34", None), (104, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(60), 100, 101, 102}


def test_language_samples_come_from_anywhere_in_a_text(spark, prose):
    """Long texts that begin alike and go on in two made-up languages."""
    start = prose(1, 400)
    ends = {"x": "ka lo mi nu", "y": "ber dog fip gut"}
    rows = [(i, start + " " + prose(i, 3_000, ends[lang]), lang) for i, lang in enumerate("xy" * 8)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [x for x, _, _ in model.predict([prose(90, 40, ends["x"]), prose(91, 40, ends["y"])])] == ["x", "y"]


@pytest.mark.parametrize("wanted", [lambda a, b: a != b, lambda a, b: a and b])
def test_toxicity_learns_words_that_tell_only_in_pairs(wanted):
    """Made-up words: the label depends on which of two a text holds, among words that say nothing."""
    rng = random.Random(8)
    lists, labels = [], []
    for _ in range(3_000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        lists.append(np.array(sorted({*rng.sample(range(100, 600), 20), *[1] * a, *[2] * b}), np.int32))
        labels.append(int(wanted(a, b)))
    model = toxicity.fit_model(lists[:2_000], np.array(labels[:2_000]), 0.5)
    size = [len(x) for x in lists[2_000:]]
    row, term = np.repeat(np.arange(1_000), size), np.concatenate(lists[2_000:])
    margin = model.margin(row, term, 1_000)
    assert ((margin > 0) == np.array(labels[2_000:])).mean() > 0.9
    for i in range(5):     # the score is a plain sum over terms and pairs
        held = model.place[lists[2_000 + i]]
        pairs = sum(model.factors[x] @ model.factors[y] for k, x in enumerate(held) for y in held[:k])
        assert margin[i] == pytest.approx(model.base + model.weights[held].sum() + pairs)


def test_only_the_last_batch_of_a_token_file_is_short(tmp_path):
    writer = token_files.SequenceWriter(str(tmp_path), 4, pa.uint32())
    for i in range(7):
        writer.add(pa.array([i]), np.full(1_500, i), np.array([0, 1_500]))
    writer.close()
    file = pa.ipc.open_file(str(tmp_path / f"{writer.name}.tokens.arrow"))
    sizes = [file.get_batch(i).num_rows for i in range(file.num_record_batches)]
    assert sizes[:-1] == [token_files.BATCH_ROWS] * (len(sizes) - 1) and sum(sizes) == 7 * 1_500 // 4
    row = 1_500     # a row is found by its number alone
    assert file.get_batch(row // token_files.BATCH_ROWS)["ids"][row % token_files.BATCH_ROWS].as_py() == [4] * 4


# Copies -----------------------------------------------------------------------

def test_similarity_equals_its_definition(prose):
    def weights(text):
        words = text.lower().replace(".", "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    a = prose(1, 90) + " " + prose(2, 30) * 2
    b = a.replace("ba", "zu", 2)
    x, y = weights(a), weights(b)
    want = sum(1 / sum(max(x[i] / x[d], y[i] / y[d]) for i in x.keys() | y.keys()) for d in x.keys() & y.keys())
    got = near_copies.similarities(pa.array([a, a, "one"]), pa.array([b, a, "two"]))
    assert got == pytest.approx([want, 1.0, 0.0])
    sample = near_copies.signatures(pa.array([a, b]))
    assert abs((sample[0] == sample[1]).mean() - want) < 0.2


def test_near_copies_share_a_class(spark, prose, odd_docs, no_docs):
    base = [prose(100 + i, 200) for i in range(12)]
    edited = [b.replace(b.split()[50], "changed", 1) for b in base]
    docs = table(spark, base + edited + base[:3] + ["one", "One!"], 10)
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert all(found[10 + i] == found[22 + i] == 10 + i for i in range(12))
    assert [found[34 + i] for i in range(3)] == [10, 11, 12] and found[38] == 37
    odd = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(odd_docs).collect()}
    assert odd == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert near_copies.near_copy_classes(no_docs).count() == 0


def test_one_of_each_class_stays_and_rows_without_id_too(spark, prose):
    texts = [(1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60)), (None, prose(1, 60)), (None, prose(3, 60)), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = near_copies.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if r.doc_id != 2)
    again = near_copies.keep_one_of_each(spark, docs.unionByName(docs.where("doc_id = 1")), "").collect()
    assert sorted(map(str, again)) == sorted(map(str, kept))


def test_no_link_is_lost_between_texts_unlike_their_centre(spark, prose):
    """Chains of edits: neighbours are near-copies, ends are not, and two chains share passages."""
    texts = []
    for seed in (500, 501):
        words = (prose(499, 90) + " " + prose(seed, 210)).split()
        for step in range(25):
            texts.append(" ".join(words))
            for k in range(3):
                words[(step * 31 + k * 97) % 300] = f"edit{seed}x{step}x{k}"
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    score = near_copies.similarities(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]))
    want = list(range(len(texts)))
    for (a, b), s in zip(pairs, score):
        if s >= near_copies.SIMILARITY:
            low, high = sorted((want[a], want[b]))
            want = [low if w == high else w for w in want]
    assert 1 < len(set(want)) < len(texts)
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_cells_link_what_one_loop_over_all_pairs_links(monkeypatch, prose):
    """Texts with and without repeated shingles; every link is a real one, and none joins two classes again."""
    monkeypatch.setattr(near_copies, "_TURN", 7)
    monkeypatch.setattr(near_copies, "_PAIRS", 70)
    rng, texts = random.Random(4), []
    for i in range(90):
        words = (prose(600 + i % 5, 70) + (" again and again and" * 4 if i % 3 == 0 else "")).split()
        for at in rng.sample(range(70), i % 4):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))

    def side(ids):
        column = pa.array([texts[i] for i in ids])
        return near_copies._Texts(np.array(ids), np.array(ids), near_copies.signatures(column).astype(np.uint8),
                                  *near_copies.weighted_shingles(column))

    def classes(links):
        own = list(range(90))
        for a, b in links:
            own = [own[a] if x == own[b] else x for x in own]
        return {frozenset(i for i in range(90) if own[i] == x) for x in own}

    home, visitors = list(range(50)), list(range(50, 90))
    pairs = [(a, b) for a in home for b in visitors]
    score = near_copies.similarities(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]))
    near = {p for p, s in zip(pairs, score) if s >= 0.8 - 1e-9}
    found = near_copies.links_in_cell(side(home), side(visitors), 0.8)
    assert set(found) <= near and classes(found) == classes(near)
    assert len(found) == 90 - len(classes(near)) < len(near)


def test_small_cells_and_few_visitors_give_the_same_classes(monkeypatch, spark, prose):
    for name, value in (("CELL_ROWS", 4), ("VISITORS", 3)):
        monkeypatch.setattr(near_copies, name, value)
    test_no_link_is_lost_between_texts_unlike_their_centre(spark, prose)


def test_repeated_passages_stay_once(spark, prose, odd_docs, no_docs):
    shared = prose(7, 60) + "."
    texts = [f"{prose(200 + i, 40)}. {shared} {prose(300 + i, 40)}." for i in range(6)] + [prose(9, 50), shared]
    found = {r.doc_id: r.text for r in repeated_runs.remove_repeated_runs(table(spark, texts)).collect()}
    assert found[0] == texts[0] and found[6] == texts[6] and found[7] == ""
    for i in range(1, 6):
        assert shared not in found[i] and found[i] == texts[i].replace(shared + " ", "")
    odd = {r.doc_id: r for r in repeated_runs.remove_repeated_runs(odd_docs).collect()}
    assert len(odd) == 8 and odd[1].text is None and odd[8].text == "é漢😀\x01▁ x" and odd[8].lang == "fr"
    clash = table(spark, texts).withColumn("cuts", F.lit("mine")).withColumn("removed_units", F.lit("old"))
    assert [(r.text, r.cuts) for r in repeated_runs.remove_repeated_runs(clash).where("doc_id = 7").collect()] == [("", "mine")]
    twice = table(spark, [shared]).unionByName(table(spark, [shared]))
    assert [r.text for r in repeated_runs.remove_repeated_runs(twice).collect()] == [shared] * 2
    assert repeated_runs.remove_repeated_runs(no_docs).count() == 0


def test_repeated_passages_go_from_their_first_word_to_their_last(spark, prose):
    """The passages begin and end inside sentences; one is a single long sentence."""
    for shared in (" ".join(prose(7, 80).split()[3:63]), prose(8, 30).replace(".", ""), prose(9, 45).replace(".", "\n")):
        texts = [f"start{i} {prose(200 + i, 40)} so{i} {shared} and{i} {prose(300 + i, 40)}" for i in range(6)]
        found = {r.doc_id: r for r in repeated_runs.remove_repeated_runs(table(spark, texts)).collect()}
        assert found[0].text == texts[0]
        for i in range(1, 6):
            assert found[i].text == texts[i].replace(shared + " ", "")
            assert found[i].removed_units == len(shared.split())


def test_fingerprints_are_the_least_words_of_all_windows_found_by_compiled_code(spark, prose, odd_docs):
    texts = [prose(700 + i, size) for i, size in enumerate((13, 14, 15, 26, 27, 28, 41, 300))] + ["same " * 50]
    docs = table(spark, texts).select("doc_id", "text")
    hashes = {r.doc_id: r.words for r in docs.select("doc_id", F.transform(
        F.split(F.rtrim("text"), " "), lambda word: F.xxhash64(word)).alias("words")).collect()}
    wanted = set()
    for doc, words in hashes.items():
        begins = range(len(words) - repeated_runs.RUN_WORDS + 1)
        wanted |= {(doc, min(begins[i:i + repeated_runs.WINDOW_WORDS], key=lambda at: (words[at] >> 28, at))) for i in begins}
    found = repeated_runs._fingerprints(docs)
    rows = [(r.doc_id, r["at"]) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "*(" in plan.split("Generate")[0].splitlines()[-1] and plan.count("split(") == 1
    assert {r.doc_id for r in repeated_runs._fingerprints(odd_docs.select("doc_id", "text")).collect()} == {7}


def test_benchmark_items_are_found_whole_and_edited(spark, prose, odd_docs, no_docs):
    items = [prose(500 + i, 40) for i in range(5)]
    words = items[1].split()
    words[9], words[25] = "changed", "again"
    texts = [prose(600 + i, 300) for i in range(20)]
    texts[3] += " " + items[0].upper()
    texts[8] = texts[8] + " " + " ".join(words) + " " + texts[9]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.benchmark_copies(table(spark, texts), benchmark).collect())
    assert found == [(3, 0), (8, 1)]
    assert decontaminate.benchmark_copies(odd_docs, benchmark).count() == 0
    assert decontaminate.benchmark_copies(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_copies(table(spark, texts), benchmark.limit(0)).count() == 0


def test_clean_documents_keep_an_id_that_a_benchmark_copy_shares(spark, prose, tmp_path):
    item = prose(500, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, prose(2, 50), "a"), (1, prose(3, 50) + " " + item, "b"), (2, None, "c"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = decontaminate.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.score or "" for r in kept.collect()) == ["", "a", "c"]


def test_every_copy_with_half_of_the_score_is_found(prose):
    """Edited copies against an alignment of every item with the whole text; edits are made up for the test."""
    items = [prose(700 + i, 8 + i) for i in range(30)]
    rng, texts = random.Random(11), []
    for i, item in enumerate(items):
        words = item.split()
        middle = words[:len(words) // 2] + ["changed"] + words[len(words) // 2 + 1:]
        third = [w if k % 3 < 2 else f"other{k}" for k, w in enumerate(words)]
        spread = [x for k, w in enumerate(words) for x in (w, f"more{k}")][:-1]
        mixed = [x for w in words for x in rng.choice([[w], [w], [w], [w, "more"], ["other"], []])]
        texts += [f"{prose(800 + i, 70)} {' '.join(copy)} {prose(900 + i, 50)}" for copy in (middle, third, spread, mixed)]
    made = decontaminate.TestItems.of(list(range(30)), items)
    words = decontaminate.hash_words(pa.array(texts))
    want = {}
    for item in range(30):
        own = np.tile(made.word[made.first[item]:made.first[item + 1]], (len(texts), 1))
        whole = decontaminate._window(words.hash, words.first[:-1], np.diff(words.first), int(np.diff(words.first).max()))
        for row, score in enumerate(decontaminate.alignment_scores(own, whole) / (2 * own.shape[1])):
            if score >= 0.5:
                want[row, item] = score
    assert all((4 * i + k, i) in want for i in range(30) for k in (0, 2))
    row, item, score = decontaminate.find_copies(pa.array(texts), made)
    assert dict(zip(zip(row.tolist(), item.tolist()), score)) == pytest.approx(want)


def test_short_benchmark_items_match_word_for_word():
    items = decontaminate.TestItems.of([0, 1, 2, 3, 4], ["Who wrote Faust?", "who wrote faust", "Why?", "", "!"])
    texts = ["Tell me: who wrote Faust? Who wrote Faust!", "who wrote the Faust", "say why", None, "", "wrote Faust"]
    row, item, score = decontaminate.find_copies(pa.array(texts), items)
    assert sorted(zip(row.tolist(), item.tolist(), score.tolist())) == [(0, 0, 1.0), (0, 1, 1.0), (2, 2, 1.0)]


# Placement and search -----------------------------------------------------------

def test_shards_are_even_and_numbered_without_gaps(spark, prose, odd_docs, no_docs):
    rows = [(i, prose(i, 20 + i % 50), "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 7}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = shards.assign_shards(docs, shards=6).collect()
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1500 and sorted(sizes) == list(range(6))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in shards.assign_shards(odd_docs, shards=16).collect()) == list(range(1, 9))
    assert shards.assign_shards(no_docs, target_bytes=1000).count() == 0


def test_shards_part_along_the_widest_dimension(spark):
    """Half of the bytes in either language, all else alike: the first cut parts the languages."""
    rows = [(i, "x" * 40, "en" if i % 2 else "pt", "one") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.shard for r in shards.assign_shards(docs, shards=2).collect()}
    assert len({found[i] for i in range(0, 400, 2)}) == len({found[i] for i in range(1, 400, 2)}) == 1
    assert set(found.values()) == {0, 1}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((40, 32))
    points = centre[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 32))
    points[100:400] = points[100]      # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 9)
        score[q] = -9
        hits += len({*found[q]} & {*np.lexsort((np.arange(3000), -score))[:5].tolist()})
    assert hits >= 0.9 * 5 * 60 and found[100] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_of_every_length_find_their_own_kind(spark):
    rows = [(i, [1.0, i / 10, 0.5]) for i in range(6)] + [(10 + i, [1.0, i / 10, 0.5, 2.0]) for i in range(3)] + [(20, [1.0] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, vectors).collect()}
    assert found == {(a, b) for a, x in rows for b, y in rows if a != b and len(x) == len(y)}
