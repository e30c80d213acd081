"""Rows that share an id, texts of white space alone, and the language model against a plain version."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import near_copies, packing, quality
from orderlake.llm.hash_tables import HashTable, index_counts, parts_of
from tests.llm.test_text_operators import TOKENIZERS


def test_very_long_white_space_is_packed(table):
    texts = [" " * 2_000_000, "a" + "\n" * 1_200_000 + "b", "one two"]
    tokenizer = packing.load_tokenizer(TOKENIZERS)
    ids = {}
    for row in packing.pack_documents(table(texts), TOKENIZERS).orderBy("doc_id", "start").collect():
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert ids == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_near_copies_go_by_row_and_not_by_id(spark, words):
    text = words(0, 200)
    near = [text + f" end{i}" for i in range(4)]
    rows = [(1, near[0]), (2, near[1]), (2, words(900, 50)), (None, near[2]), (None, words(2000, 50)), (None, words(3000, 60)), (None, words(3000, 60) + " more"), (7, None), (7, "")]
    kept = {tuple(row) for row in near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept - {rows[5], rows[6]} == {rows[0], rows[2], rows[4], rows[7], rows[8]} and len(kept & {rows[5], rows[6]}) == 1


def discount(counts, n):
    n1, n2, n3, n4 = (max(1, sum(c == i for c in counts)) for i in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    i = min(n, 3)
    above, here = ((n2, n1), (n3, n2), (n4, n3))[i - 1]
    return min(max(i - (i + 1) * share * above / here, 0.05), i - 0.05)


def perplexity_by_hand(training, lang, text):
    """Interpolated modified Kneser-Ney over word pairs; discounts are shared by all languages."""
    pairs = Counter((of, before, word) for of, own in training for before, word in zip([None, *own.split()], own.split(), strict=False))
    after = Counter((of, word) for of, _, word in pairs)
    followers, total, mass = Counter(), Counter(), defaultdict(float)
    for (of, before, _), n in pairs.items():
        total[of, before] += n
        mass[of, before] += discount(pairs.values(), n)
    followers = {word: n for (of, word), n in after.items() if of == lang}
    taken = {word: discount(after.values(), n) for word, n in followers.items()}
    every = sum(followers.values())

    def single(word):
        return (followers.get(word, 0) - taken.get(word, 0)) / every + sum(taken.values()) / every / (len(followers) + 1)

    def pair(before, word):
        if not total[lang, before]:
            return single(word)
        n = pairs[lang, before, word]
        return (n - (discount(pairs.values(), n) if n else 0) + mass[lang, before] * single(word)) / total[lang, before]
    words = text.split()
    return math.exp(-sum(math.log(pair(*at)) for at in zip([None, *words], words, strict=False)) / len(words))


def test_perplexity_equals_a_plain_model(spark):
    draw = np.random.default_rng(9)
    vocabulary = [f"w{i}" for i in range(30)]
    training = [(lang, " ".join(draw.choice(vocabulary[start:start + 20], draw.integers(1, 15), p=np.arange(1, 21) / 210)))
                for lang, start in (("en", 0), ("fr", 10)) for _ in range(60)]
    model = quality.train(spark.createDataFrame([(text, lang) for lang, text in training], "text string, lang string").repartition(3))
    asked = [(lang, " ".join(draw.choice([*vocabulary, "new"], 12))) for lang in ("en", "fr") * 10]
    got = quality.perplexities(model, pa.array([text for _, text in asked]), pa.array([lang for lang, _ in asked])).to_pylist()
    assert got == pytest.approx([perplexity_by_hand(training, *one) for one in asked], rel=1e-4)


def test_hash_tables_find_their_keys_alone():
    draw = np.random.default_rng(2)
    keys = np.unique(np.append(draw.integers(0, 2**64 - 1, 3000, dtype=np.uint64), np.uint64(5) << np.uint64(50) | draw.integers(0, 2**44, 500, dtype=np.uint64) << np.uint64(4)))
    logs = -draw.random(len(keys)) * 9
    table = HashTable(np.append(0, np.cumsum(index_counts(keys))).astype(np.uint32), *parts_of(keys, logs, 7000.0), np.array([7000.0]))
    assert np.abs(table.find(keys, np.nan) - logs).max() < 1e-4
    assert np.isnan(table.find(draw.integers(0, 2**64 - 1, 3000, dtype=np.uint64), np.nan)).all()
