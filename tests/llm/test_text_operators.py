"""Text operators against brute-force versions, exact round trips and laws."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (
    edit_fingerprints, encoding, exact_dedup, membership, near_copies, packing, quality, scoring, sharding, substring_dedup, url_filter)
from orderlake.llm.components import connected_components
from orderlake.llm.tables import RunTables
from orderlake.llm.words import word_hashes

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _rows(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def _one_space(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


# -- words and helpers ------------------------------------------------------------------

def test_word_hashes_follow_words(odd_texts):
    found = word_hashes(pa.array(odd_texts))
    expected = [(text or "").encode().split() for text in odd_texts]
    assert np.diff(found.bounds).tolist() == [len(words) for words in expected]
    flat = [word for words in expected for word in words]
    assert len(set(zip(flat, found.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_hashing_long_texts_takes_little_memory():
    texts = pa.array(["x" * 99 + " "]).take(pa.array([0] * 40_000))
    tracemalloc.start()
    try:
        found = word_hashes(texts)
        assert len(found.hashes) == 40_000 and tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_kept_tables_leave_no_shuffle_files(spark):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffles():
        return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*.data")}
    before = shuffles()
    kept = RunTables(spark, "test").keep(spark.range(1000).repartition(3, "id"), "rows")
    assert not shuffles() - before and kept.count() == 1000


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 2), (2, 1), (1, 3), (5, 5)]
    found = connected_components(RunTables(spark, "test"), spark.createDataFrame(edges, "a bigint, b bigint"))
    got = {row["node"]: row["component"] for row in found.collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}, 1: 1, 2: 1, 3: 1}


def test_membership_is_exact_even_with_a_full_bitmap(spark, monkeypatch):
    monkeypatch.setattr(membership, "MOST_BITS", 64)
    frame = spark.range(500).select(F.when(F.col("id") > 3, F.col("id")).alias("id"), F.lit(1).alias("word"))
    keys = spark.range(100, 300)
    assert membership.rows_with(frame, keys, "id").count() == 200
    rest = membership.rows_without(frame, keys, "id")
    assert rest.count() == 300 and rest.columns == ["id", "word"]


# -- exact copies and shards ------------------------------------------------------------

@pytest.mark.parametrize("options", [{}, {"block_chars": 3}, {"block_chars": 2, "key": lambda block: F.crc32(block.cast("binary")) % 3}])
def test_equal_texts_are_grouped_whatever_the_blocks(table, odd_texts, options):
    texts = [text if text is None or len(text) < 100 else text[:40] for text in odd_texts] + ["abcdefgh", "abcdefgx", "abcdabcd", "abcd", "efgh"]
    got = _rows(exact_dedup.duplicate_groups(table(texts), **options))
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(_one_space(text), []).append(i)
    assert len(got) == len(texts)
    for text, ids in same.items():
        for i in ids:
            assert tuple(got[i]) == (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())


def test_dropping_copies_keeps_columns_and_one_of_each(table, odd_texts):
    docs = table(odd_texts)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({_one_space(text) for text in odd_texts})


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "a"), (3, "d  e"), (3, "d e"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((_one_space(row["text"]), row["doc_id"] or 0) for row in exact_dedup.drop_duplicates(docs).collect())
    assert kept == [("", 4), ("a", 1), ("b", 2), ("c", 0), ("d e", 3)]
    assert exact_dedup.duplicate_groups(docs).where("kept").count() == 5


def _fits(sizes, capacity, shards):
    load, used = 0, 1
    for size in sizes:
        used, load = (used + 1, size) if load + size > capacity else (used, load + size)
    return used <= shards


@pytest.mark.parametrize("sizes", [[5], [1] * 100, [50, 1, 1, 1, 1], [3, 9, 2, 7, 7, 1, 4, 4, 8, 2], list(range(1, 60))])
def test_smallest_capacity_and_its_cuts(spark, sizes):
    shards = 4
    least = next(c for c in range(max(sizes), sum(sizes) + 1) if _fits(sizes, c, shards))
    frame = spark.createDataFrame([(sizes,)], "s array<bigint>").withColumn("c", sharding.smallest_capacity(F.col("s"), shards))
    frame = RunTables(spark, "test").keep(frame.withColumn("l", sharding._latest_starts(F.col("s"), F.col("c"))), "latest")
    row = frame.select("c", sharding.cut_points(F.col("s"), F.col("c"), F.col("l"), shards).alias("cuts")).first()
    assert row["c"] == least
    loads = [sum(sizes[i:j]) for i, j in zip(row["cuts"], [*row["cuts"][1:], len(sizes)], strict=True)]
    assert len(loads) <= shards and max(loads) <= least


def test_shards_are_whole_and_slots_gapless(table, odd_texts):
    texts = odd_texts + [f"text number {i}" for i in range(300)]
    got = sharding.assign_shards(table(texts), 5).collect()
    assert sorted(row["doc_id"] for row in got) == list(range(len(texts)))
    by_text = {}
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["size"] == len(text.encode()) + 16
        by_text.setdefault(text, set()).add(row["shard"])
    assert all(len(shards) == 1 for shards in by_text.values())
    for shard in {row["shard"] for row in got}:
        slots = sorted(row["slot"] for row in got if row["shard"] == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < 5


# -- near copies and repeated passages -------------------------------------------------------

def _tokens(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(table, words, odd_texts, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL_GROUP", 8)  # so that the small test also splits groups and compares blocks
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 6)
    texts = odd_texts[:-1] + [f"{words(100 * (i % 3), 90)} end{i} {words(7, i % 7)}" for i in range(40)] + [words(100, 60) + f" {words(9000 + 10 * i, i)}" for i in range(20)]
    got = _rows(near_copies.near_copy_classes(table(texts)))
    sets, links, root = list(map(_tokens, texts)), Counter(), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8:
            links.update((i, j))
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    assert {i: (row["class_id"], row["n_links"]) for i, row in got.items()} == {i: (root[i], links[i]) for i in range(len(texts))}


def test_pairs_within_a_large_group_reach_the_recall():
    """All texts share a passage; each pair has a similarity of 0.8 and must stay together through all splits of a run."""
    pairs, passage = 6_000, [f"p{i}" for i in range(44)]
    texts = []
    for i in range(pairs):  # 72 of 90 tokens are common to both
        own = [*passage, *(f"w{i}x{k}" for k in range(32))]
        texts += [" ".join([*own, *(f"{side}{i}x{k}" for k in range(9))]) for side in "ab"]
    first, second = map(_tokens, texts[:2])
    assert len(first & second) / len(first | second) == near_copies.SIMILARITY
    sampled = near_copies.sample_texts(pa.RecordBatch.from_pydict({"doc_id": list(range(2 * pairs)), "text": texts}))
    samples = sampled["samples"].flatten().to_numpy().reshape(pairs, 2, -1)
    together = (samples[:, 0] == samples[:, 1])[:, np.array(near_copies._PATHS)].all(2).any(1)
    assert together.mean() >= 0.95


def test_repeated_passages_match_brute_force(table, words, odd_texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BATCH_TEXTS", 4)
    texts = odd_texts + [words(10_000, 19), words(10_000, 19), f"{words(10_000, 25)} new {words(0, 30)}", words(10_003, 21), "a b " * 40, words(0, 5_000)]
    docs = table(texts)
    got = _rows(substring_dedup.remove_repeats(docs.unionByName(docs.where("doc_id = 9"))))  # one row is there twice
    seen = set()
    for i, text in enumerate(texts):
        own, covered = (text or "").encode().split(), set()
        for start in range(len(own) - 19):
            window = tuple(own[start:start + 20])
            covered.update(range(start, start + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(word for at, word in enumerate(own) if at not in covered)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"].encode()) == (len(own), len(covered), kept)
    assert set(docs.columns) <= set(got[0].asDict())


def test_edges_of_a_shard_take_little_memory(words):
    """All repeats are found, though only part of a shard's edges is worked on at a time."""
    texts = [words(4_000 * i, 4_000) for i in range(240)] + [words(4_000 * i + 100, 50) for i in range(10)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(250)), "text_key": [0] * 250, "text": texts})
    shard = pa.Table.from_batches([substring_dedup.pack_paths(batch.slice(i, 240), 1) for i in (0, 240)])
    tracemalloc.start()
    found = substring_dedup.resolve_shard(shard)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    covered = {(doc, at) for doc, start, end in zip(*(found[name].to_pylist() for name in ("doc_id", "start", "end")), strict=True) for at in range(start, end)}
    assert covered == {(240 + i, at) for i in range(10) for at in range(50)}
    assert peak < 60 * 4_000 * 240


# -- tokens ---------------------------------------------------------------------------------

def test_encoding_equals_the_library_and_decodes(table, odd_texts):
    import sentencepiece
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = _rows(encoding.encode_documents(table(odd_texts), path))
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["decoded"] == library.decode(ids)


def test_packing_keeps_all_ids_within_capacity(table, odd_texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(table(odd_texts), TOKENIZERS, capacity=64).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((row["piece"], row) for row in pieces if row["doc_id"] == i)
        ids = np.frombuffer(b"".join(row["ids"] for _, row in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row["start"] for _, row in own] == [0, *np.cumsum([row["length"] for _, row in own])[:-1]]
        assert all(row["length"] == 64 for _, row in own[1:])
    for sequence in {row["sequence_id"] for row in pieces}:
        inside = sorted((row["offset"], row["length"]) for row in pieces if row["sequence_id"] == sequence)
        assert [offset for offset, _ in inside] == [0, *np.cumsum([length for _, length in inside])[:-1]] and sum(n for _, n in inside) <= 64


def test_packing_takes_the_tightest_open_sequence():
    lengths = np.random.default_rng(5).integers(1, 101, 400)
    sequences, _ = packing.pack_lengths(lengths, 100)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(100 - length)
    assert sequences.max() + 1 == len(rooms)


# -- models ---------------------------------------------------------------------------------

@pytest.mark.parametrize("word_bits", [scoring.WORD_BITS, 3, 0])
def test_scores_match_direct_counts(table, odd_texts, monkeypatch, word_bits):
    """Each place is scored by all others, exactly, however few words the tasks hold."""
    monkeypatch.setattr(scoring, "COMMON_WORDS", 3)
    texts = odd_texts + ["the cat sat on the mat", "the cat ate the cat food", "on the mat the cat sat", "the the the"]
    got = _rows(scoring.score_documents(table(texts), word_bits=word_bits))
    split = [(text or "").encode().split() for text in texts]
    single, pairs = Counter(w for words in split for w in words), Counter(p for words in split for p in zip(words, words[1:], strict=False))
    total = sum(single.values())
    for i, words in enumerate(split):
        score = math.log(single[words[0]] / total) if words else 0
        for a, b in zip(words, words[1:], strict=False):
            score += math.log((pairs[a, b] - 1) / (single[a] - 1) if pairs[a, b] > 1 else 0.4 * single[b] / total)
        assert got[i]["n_words"] == len(words) and got[i]["log_score"] == pytest.approx(score)
        assert (got[i]["mean_log_score"] is None) == (not words)


def test_classifier_rejects_noise_and_keeps_held_out_text(spark, table):
    rng = np.random.default_rng(3)
    common = [f"word{i}" for i in range(60)]
    good = [" ".join(rng.choice(common, 80)) for _ in range(300)]
    bad = [" ".join(f"{a}{b}!!" for a, b in rng.integers(0, 10**6, (80, 2))) for _ in range(30)]
    texts = good + bad + [None, ""]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(305, 0, 0), (306, None, None)], "doc_id bigint, quality int, toxic int")
    docs = table(texts)
    shared = docs.where("doc_id = 250").unionByName(docs.where("doc_id = 300").withColumn("doc_id", F.lit(250).cast("bigint")))
    both = quality.keep_good_documents(docs.where("doc_id <> 250").unionByName(shared), labels)
    assert [row["text"] for row in both.where("doc_id = 250").collect()] == [good[250]]
    kept = {row["doc_id"] for row in quality.keep_good_documents(docs, labels).collect()}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(300, 330)) and {330, 331} <= kept
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == len(texts)
    model = quality.train(docs.limit(200))
    own = model.orders[0]
    assert np.exp(own.log_probability).sum() == pytest.approx(1, abs=0.05)  # what is left goes to unknown words


def test_short_trusted_texts_do_not_excuse_long_noise(spark, table):
    """The noise is made up: every other word of it is in no other text."""
    rng = np.random.default_rng(4)
    common = [f"word{i}" for i in range(60)]
    good = [" ".join(rng.choice(common, 80)) for _ in range(400)]
    short = [f"name{i} place{i}" for i in range(40)]
    noise = [" ".join(f"{word} x{i}y{k}" for k, word in enumerate(rng.choice(common, 40))) for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(440)], "doc_id bigint, quality int, toxic int")
    kept = {row["doc_id"] for row in quality.keep_good_documents(table(good + short + noise), labels).collect()}
    assert not kept & set(range(440, 460)) and len(kept) >= 430


def test_rare_languages_have_a_model_and_all_other_trusted_text_sets_thresholds(spark, table, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice([f"word{i}" for i in range(60)], 40)) for _ in range(306)]
    docs = table(texts[:300]).unionByName(table(texts[300:], first=300, lang="eo"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    trained = []
    train = quality.train
    monkeypatch.setattr(quality, "train", lambda chosen: trained.extend(chosen.select("doc_id", "lang").collect()) or train(chosen))
    verdicts = quality.judge_documents(docs, labels, quantile=1.0)
    assert Counter(row["lang"] for row in trained) == {"en": 300, "eo": 6}
    assert {row["doc_id"] for row in trained} == set(range(306))
    scores = verdicts.table().collect()
    assert len(scores) == 306 and all(row["kept"] and row["threshold"] for row in scores)


def test_scores_rest_on_grams_that_machines_do_not_hold(spark, table, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.5, size) % 300) for size in rng.integers(1, 50, 200)]
    docs = table([*texts, *texts[:20], None, ""]).unionByName(table(texts[:9], first=300, lang="eo"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id bigint, quality int, toxic int")
    whole = {row["doc_id"]: row["perplexity"] for row in quality.judge_documents(docs, labels).scores.collect()}
    monkeypatch.setattr(quality, "HELD_GRAMS", 5)
    few = {row["doc_id"]: row["perplexity"] for row in quality.judge_documents(docs, labels).scores.collect()}
    assert len(few) == 231 and {i for i, score in few.items() if score is None} == {220, 221, *range(300, 309)} == {i for i, score in whole.items() if score is None}
    assert [few[i] or 0 for i in range(231 - 9)] == pytest.approx([whole[i] or 0 for i in range(231 - 9)], rel=1e-3)
    assert few[0] == few[200]


def _judge_noting_tables(spark, table, monkeypatch, note):
    """Judge a few documents with a small held model; ``note`` gets the name and the frame of each table that is kept."""
    keep = quality.RunTables.keep

    def noting(run, frame, name):
        kept = keep(run, frame, name)
        note(name, frame, kept)
        return kept
    monkeypatch.setattr(quality.RunTables, "keep", noting)
    monkeypatch.setattr(quality, "HELD_GRAMS", 5)
    docs = table([f"one two three w{i} w{i + 1}" for i in range(20)])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert all(row["perplexity"] for row in quality.judge_documents(docs, labels).scores.collect())


def test_a_model_is_deleted_before_the_next_is_trained(spark, table, monkeypatch):
    models, left = [], []
    train = quality.train

    def training(chosen):
        left.extend(file for file in models if os.path.exists(file))
        return train(chosen)
    monkeypatch.setattr(quality, "train", training)
    _judge_noting_tables(spark, table, monkeypatch, lambda name, _, kept: models.extend(
        file.removeprefix("file://") for file in kept.inputFiles() if name == "fitted"))
    assert models and not left


def test_texts_are_scored_and_looked_up_in_one_pass(spark, table, monkeypatch):
    """With a pass for each, executors hold the Python workers of both."""
    passes = []
    _judge_noting_tables(spark, table, monkeypatch, lambda name, frame, _: passes.append((name, frame._jdf.queryExecution().executedPlan().toString())))
    assert not [name for name, plan in passes if "ArrowEvalPython" in plan]


def test_long_texts_are_told_by_their_words(table, words):
    texts = [words(0, 29), words(0, 30), " \n" + words(0, 29) + " ", "\t" + words(0, 30), None, "", "x" * 20_000, words(0, 5_000)]
    got = _rows(table(texts).select("doc_id", quality.is_long("text").alias("long")))
    assert [got[i]["long"] for i in range(len(texts))] == [False, True, False, True, False, False, False, True]


def test_equal_texts_have_equal_perplexity():
    """A text at the threshold must not be kept in one place and rejected in another."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 50, size)) for size in rng.integers(0, 40, 200)]
    grams, _, _ = quality.gram_hashes(pa.array(texts), pa.array(["en"] * len(texts)), 1)
    keys = np.unique(grams[0])
    model = quality.Model({"en": -9.0}, [quality.Grams(keys, np.log(rng.random(len(keys))), keys[:0], np.zeros(0))])
    got = quality.perplexities(model, pa.array(texts + texts[::-1]), pa.array(["en"] * 2 * len(texts))).to_pylist()
    assert got[:len(texts)] == got[len(texts):][::-1]
    assert all((score is None) == (not text) for score, text in zip(got, texts, strict=False))


def test_fingerprints_follow_edits(table, words, odd_texts):
    text = words(0, 800)
    edited = text[:2000] + "some new words " + text[2000:]
    same, near, other = edit_fingerprints.fingerprints([text, edited, words(50_000, 800)])
    assert edit_fingerprints.likeness(same[None], near[None])[0] >= edit_fingerprints.NEAR > 0.1 > edit_fingerprints.likeness(same[None], other[None])[0]
    texts = odd_texts + [text, edited]
    got = _rows(edit_fingerprints.edit_likeness(table(texts)))
    for i, own in enumerate(texts):
        own, after = own or "", texts[i - 1] or ""
        n = len(own) // 3
        assert got[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - n] + after[:n]).encode()).hexdigest()
    assert got[3]["fingerprint"] == got[4]["fingerprint"]
    near_ones = _rows(edit_fingerprints.near_text_classes(table(texts)))
    assert near_ones[len(texts) - 1]["class_id"] == near_ones[len(texts) - 2]["class_id"]


def test_url_rules(spark):
    urls = ["http://Shop.example.com/en/1", "https://www.example.com/en/?q", "http://a.com", "http://a.com?x/", "ftp://b.net/es/x#y", "http://bnet/es/",
            "no scheme", None, "http://NET/fr/", "http://x.org/en/", "http://" + "a." * 3000 + "com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    expected = ["example.com/en/", "www.example.com/en/", None, None, "net/es/", None, None, None, "net/fr/", None, "com/"]
    verdicts = ["block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow", "allow"]
    got = _rows(url_filter.judge_urls(pages, url_filter.LANGUAGE_RULES), "page_id")
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(len(urls))] == list(zip(expected, verdicts, strict=True))
    assert (got[0]["host"], got[1]["path"], got[6]["host"]) == ("shop.example.com", "/en/", "")
    assert url_filter.judge_urls(pages, []).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)


def test_rules_with_equal_digests_are_told_apart(monkeypatch, spark):
    monkeypatch.setattr(url_filter, "digest", lambda key: len(key))
    index = url_filter.build_index(spark, [("aa/", "allow"), ("bb/", "block"), ("c/", "block")])
    from pyspark import SparkFiles
    found = url_filter.MappedRules(SparkFiles.get(index.file)).find(["bb/", "aa/", "cc/", "c/", "d/"])
    assert found.tolist() == [2, 1, -1, 0, -1]  # places in the order of digests


# -- empty tables -----------------------------------------------------------------------------

@pytest.mark.parametrize("operator", [
    exact_dedup.duplicate_groups, exact_dedup.drop_duplicates, lambda docs: sharding.assign_shards(docs, 5), near_copies.near_copy_classes,
    near_copies.drop_near_copies, substring_dedup.remove_repeats, scoring.score_documents, edit_fingerprints.edit_likeness,
    lambda docs: packing.pack_documents(docs, TOKENIZERS), lambda docs: encoding.encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))])
def test_empty_tables_and_rows_without_ids(table, operator):
    docs = table(["some text", None, "some text"])
    assert operator(docs.limit(0)).collect() == []
    operator(docs.withColumn("doc_id", F.when(F.col("doc_id") == 2, F.col("doc_id")))).collect()
