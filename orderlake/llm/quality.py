"""Quality classifier: perplexity under a language model of trusted text.

An interpolated n-gram model with modified Kneser-Ney discounts is trained on
trusted documents.  Their texts are dealt into two halves by hash, and each half
trains a model that judges the texts of the other.  So every trusted document
counts in a model and in the thresholds, and none is judged by itself.

Pairs of words are counted in ranges of the word before, which also hold all that
its probabilities need.  Each machine maps one file with the model's commonest
words and pairs, up to a fixed number.  Documents are scored there as if there
were no others.  What the others add is looked up where they are, by hash, and
summed by text, so scores rest on the whole model however large it is.

A document is rejected if its perplexity exceeds that of nearly all trusted text
of its language and length: texts of a few words vary most, and would set a
threshold that long noisy ones pass.

Each language has a model of its own: the language is part of every word's hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.hash_tables import INDEX_BITS, HashTable, index_counts, parts_of
from orderlake.llm.membership import rows_with, rows_without
from orderlake.llm.tables import WHITE_SPACE, RunTables, documents_of, small_batches
from orderlake.llm.words import mix, word_hashes

#: Words in an n-gram.
ORDER = 2
#: The file has the pairs in so many ranges of the word before, told by its top bits.
RANGES = 16
RANGE_SHIFT = np.uint64(60)
#: Pairs that a task gathers before it passes them on.
PAIRS_HELD = 500_000
#: Levels that counts are told apart by: their binary digits.
LEVELS = 48
PACKED = ("contexts", "lengths", "words", "counts")
FITTED = ("keys", "log_probability", "contexts", "log_weight")
SINGLE = ("single", "single_probability")
REST = ("rest_keys", "rest_values")
#: Stand for the word before where a word is looked up by itself: for its weight as a word before, and for its own share.
BEFORE, ALONE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: The most words, words before and pairs, each, that machines hold of a model.
HELD_GRAMS = 1 << 19
#: Bytes of text whose pairs one task counts, and of text for which one looks up a share of the model.
SHARD_BYTES, LOOKUP_BYTES = 8 << 20, 32 << 20
#: Parts in which the texts that a model judges are looked up, one after the other, so that the disks hold one part's words
#: at a time.  Texts that one task could look up are one part.
PARTS = 3
#: Bytes that are sent of a hash.
KEY_BYTES = 6
#: A document passes if its perplexity is at most this quantile of trusted text of its language and length.
TRUSTED_QUANTILE = 0.995
#: Texts of at least so many words are long; long and short ones have thresholds of their own.
LONG_WORDS = 30
#: With fewer trusted texts of its length, a text has the threshold of all lengths.
LEAST_TEXTS = 100
#: Steps in which thresholds are told apart, for each unit of log perplexity.
LOG_STEPS = 1000
#: Texts that a task works on at once.
BATCH_TEXTS = 200


class Grams(NamedTuple):
    """N-grams of one order, as sorted hashes, with what the model says of them."""

    keys: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


class Pairs(NamedTuple):
    """What the model says of word pairs, and of the words before, in compact tables."""

    log_probability: HashTable
    log_weight: HashTable


class Model(NamedTuple):
    """The language model: log probability of an unknown word by language, then single words, and pairs if it has any.

    ``file`` names the copy that each machine has, if there is one.  ``rest`` has
    what the words and pairs that are not in it add to a score, if there are any;
    it is one of the ``tables`` that the training kept.
    """

    unknown: dict[str, float]
    orders: list[Grams | Pairs]
    file: str = ""
    rest: DataFrame | None = None
    tables: RunTables | None = None


def language_hash(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def gram_hashes(texts: pa.Array, langs: pa.Array, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each order, the hash of the n-gram that ends at each word, and of the words before that word.

    Also the bounds of the documents among the words.  Start marks stand before
    a document's first word; they are the hash of its language.
    """
    words = word_hashes(texts)
    counts = np.diff(words.bounds)
    names = langs.fill_null("").dictionary_encode()
    salts = np.array([language_hash(lang) for lang in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
    salt = np.repeat(salts, counts)
    own = mix(words.hashes ^ salt)
    place = np.arange(len(own)) - np.repeat(words.bounds[:-1], counts)
    grams, contexts = [own], [salt]
    for back in range(1, order):
        before = salt.copy()
        before[back:] = np.where(place[back:] >= back, own[:-back], salt[back:])
        grams.append(mix(grams[-1] * np.uint64(0x9E3779B97F4A7C15) + before))
        shifted = salt.copy()
        shifted[1:] = np.where(place[1:] >= 1, grams[-2][:-1], salt[1:])
        contexts.append(shifted)
    return grams, contexts, words.bounds


def sum_pairs(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (context, word) pairs in order, with their summed counts."""
    order = np.lexsort((words, contexts))
    contexts, words, counts = contexts[order], words[order], counts[order]
    first = np.flatnonzero(np.append(True, (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1]))) if len(order) else order
    return contexts[first], words[first], np.add.reduceat(counts, first) if len(first) else counts


def pack_pairs(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Sorted pairs as bytes, with each context once."""
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])) if len(contexts) else np.zeros(0, np.int64)
    return [contexts[first].tobytes(), np.diff(np.append(first, len(contexts))).astype(np.uint32).tobytes(), words.tobytes(), counts.astype(np.uint32).tobytes()]


def unpack_pairs(contexts: bytes, lengths: bytes, words: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.repeat(np.frombuffer(contexts, np.uint64), np.frombuffer(lengths, np.uint32)), np.frombuffer(words, np.uint64),
            np.frombuffer(counts, np.uint32).astype(np.int64))


def _pair_rows(group: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [unpack_pairs(*row) for row in zip(*(group[name].to_pylist() for name in PACKED), strict=True)]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def count_pairs(docs: DataFrame, range_bits: int) -> DataFrame:
    """Pairs of (text, lang) rows, merged for each language and range of contexts.

    Also, one after the other: how many pairs occur once, twice, and so on to four
    times, and how many pairs and contexts there are of each level (see :func:`levels`).
    """
    def by_range(lang: str, found: list[tuple]) -> pa.RecordBatch:
        contexts, words, counts = sum_pairs(*(np.concatenate(column) for column in zip(*found, strict=True)))
        ends = np.searchsorted(contexts >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1, dtype=np.uint64))
        rows = [(lang, i, *pack_pairs(contexts[a:b], words[a:b], counts[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
        return pa.RecordBatch.from_pylist([dict(zip(("lang", "range", *PACKED), row, strict=True)) for row in rows],
                                          pa.schema([("lang", pa.string()), ("range", pa.int32()), *((name, pa.binary()) for name in PACKED)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[tuple]] = {}
        held = 0
        for whole in batches:
            for batch in (whole.slice(i, BATCH_TEXTS) for i in range(0, len(whole), BATCH_TEXTS)):
                grams, contexts, bounds = gram_hashes(batch["text"], batch["lang"], ORDER)
                names = batch["lang"].fill_null("").dictionary_encode()
                langs = np.repeat(names.indices.to_numpy(), np.diff(bounds))
                for code, lang in enumerate(names.dictionary.to_pylist()):
                    own = langs == code
                    waiting.setdefault(lang, []).append(sum_pairs(contexts[1][own], grams[0][own], np.ones(int(own.sum()), np.int64)))
                held += len(langs)
                if held >= PAIRS_HELD:
                    yield from (by_range(lang, found) for lang, found in waiting.items())
                    waiting, held = {}, 0
        yield from (by_range(lang, found) for lang, found in waiting.items())

    def merge(group: pa.Table) -> pa.Table:
        contexts, words, counts = sum_pairs(*_pair_rows(group))
        totals = np.add.reduceat(counts, np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])))
        return pa.table([group["lang"][:1], group["range"][:1], *([part] for part in pack_pairs(contexts, words, counts)),
                         [np.concatenate([np.bincount(counts[counts <= 4], minlength=5)[1:], levels(counts), levels(totals)])]],
                        names=["lang", "range", *PACKED, "tally"])
    packed = ", ".join(f"{name} binary" for name in PACKED)
    return docs.select("text", "lang").mapInArrow(count, f"lang string, range int, {packed}").groupBy("lang", "range").applyInArrow(
        merge, f"lang string, range int, {packed}, tally array<bigint>")


def levels(counts: np.ndarray) -> np.ndarray:
    """How many counts have one binary digit, two, and so on."""
    return np.bincount(np.log2(counts).astype(np.int64), minlength=LEVELS)


def least_held(found: np.ndarray) -> int:
    """The least power of two that at most ``HELD_GRAMS`` counts reach, from how many there are of each level."""
    return 1 << int((np.cumsum(found[::-1])[::-1] > HELD_GRAMS).sum())


def discounts(tally: np.ndarray) -> np.ndarray:
    """What to take from counts of one, two, and three or more (at 1, 2 and 3), from how many n-grams have the counts 1 to 4."""
    n1, n2, n3, n4 = np.maximum(tally, 1).tolist()
    share = n1 / (n1 + 2 * n2)
    return np.array([0, *(min(max(i - (i + 1) * share * above / here, 0.05), i - 0.05) for i, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def followed_words(pairs: DataFrame) -> DataFrame:
    """(lang, range, word, n, once): after how many different words each word stands, for each range that has it; ``once`` marks one of its rows."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words, n = np.unique(np.frombuffer(batch["words"][row].as_py(), np.uint64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([batch["lang"][row].as_py()] * len(words), pa.string()), pa.array([batch["range"][row].as_py()] * len(words), pa.int32()),
                                                  pa.array(words.view(np.int64)), pa.array(n)], names=["lang", "range", "word", "n"])
    same = Window.partitionBy("lang", "word")  # at most one row for each range
    return pairs.select("lang", "range", "words").mapInArrow(follow, "lang string, range int, word bigint, n bigint").select(
        "lang", "range", "word", F.sum("n").over(same).alias("n"), (F.col("range") == F.min("range").over(same)).alias("once"))


def train(docs: DataFrame) -> Model:
    """Fit the model to (text, lang) rows.

    Pairs are shuffled once, by the word before, so that all that a context
    needs is in one place.  Each machine gets the commonest words, words before
    and pairs as one file, at most ``HELD_GRAMS`` of each.
    """
    run = RunTables(docs.sparkSession, "quality-model")
    range_bits = max(RANGES.bit_length() - 1, (text_bytes_of(docs) // SHARD_BYTES).bit_length())
    pairs = run.keep(count_pairs(docs, range_bits), "pairs")
    words = run.keep(followed_words(pairs), "words")
    # At most ``LEVELS`` rows for each language.
    sizes = words.where("once").groupBy("lang", (F.length(F.bin("n")) - 1).alias("level")).agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("size"), *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))).toPandas()
    found = np.zeros(4 + 2 * LEVELS, np.int64)
    for place, n in pairs.select(F.posexplode("tally")).groupBy("pos").agg(F.sum("col")).collect():
        found[place] = n
    least_pair, least_context = least_held(found[4:4 + LEVELS]), least_held(found[4 + LEVELS:])
    least_word = least_held(np.bincount(sizes["level"], sizes["size"], LEVELS))
    pair_discounts = discounts(found[:4])
    word_discounts = discounts(sizes[["n1", "n2", "n3", "n4"]].sum().to_numpy())
    totals, unknown, weights = {}, {}, {}
    for lang, row in sizes.groupby("lang").sum().iterrows():
        taken = float(word_discounts[1:] @ [row["n1"], row["n2"], row["size"] - row["n1"] - row["n2"]])
        totals[lang], unknown[lang], weights[lang] = int(row["total"]), -float(np.log(row["size"] + 1)), taken / float(row["total"])

    def fit(ranged: pa.Table, own_words: pa.Table) -> pa.Table:
        lang = ranged["lang"][0].as_py()
        contexts, after, counts = _pair_rows(ranged)
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(contexts))))
        less = pair_discounts[np.minimum(counts, 3)]
        total, mass = np.add.reduceat(counts, first), np.add.reduceat(less, first)
        own_words = own_words.sort_by("word")
        word, n, once = own_words["word"].to_numpy().view(np.uint64), own_words["n"].to_numpy(), own_words["once"].to_numpy()
        order = np.argsort(word)
        word, n, once = word[order], n[order], once[order]
        nowhere = weights[lang] * np.exp(unknown[lang])
        alone = (n - word_discounts[np.minimum(n, 3)]) / totals[lang] + nowhere
        single = alone[np.searchsorted(word, after)]
        weight = mass / total
        p = np.log((counts - less) / total[of] + weight[of] * single)
        weight = np.log(weight)
        keys = pair_keys(contexts, after)
        pair, context, common = counts >= least_pair, total >= least_context, n >= least_word
        order = np.flatnonzero(pair)[np.argsort(keys[pair])]
        rest_keys = np.concatenate([rest_key(after, contexts)[~pair], rest_key(contexts[first], BEFORE)[~context], rest_key(word, ALONE)[once & ~common]])
        rest = np.concatenate([(p - weight[of] - np.log(single))[~pair], weight[~context], np.log(alone / nowhere)[once & ~common]])
        columns = (keys[order], p[order].astype(np.float32), contexts[first][context], weight[context].astype(np.float32),
                   word[once & common], np.log(alone[once & common]).astype(np.float32), rest_keys, rest.astype(np.float32))
        return pa.table([ranged["range"][:1], *(pa.array([x.tobytes()], pa.binary()) for x in columns), [p.min()], [weight.min()], [len(rest)]],
                        names=["range", *FITTED, *SINGLE, *REST, "least_probability", "least_weight", "others"])
    fitted = ", ".join(f"{name} binary" for name in (*FITTED, *SINGLE, *REST))
    fitted = run.keep(pairs.groupBy("lang", "range").cogroup(words.groupBy("lang", "range")).applyInArrow(
        fit, f"range int, {fitted}, least_probability double, least_weight double, others bigint").withColumn(
            "range", F.shiftright("range", range_bits - RANGES.bit_length() + 1)), "fitted")
    run.drop("pairs")
    run.drop("words")
    listed = fitted.select(*SINGLE).toArrow()  # at most HELD_GRAMS words
    word, probability = (np.frombuffer(b"".join(listed[name].to_pylist()), kind) for name, kind in zip(SINGLE, (np.uint64, np.float32), strict=True))
    order = np.argsort(word)
    by_salt = sorted((language_hash(lang), weight) for lang, weight in weights.items())
    single = Grams(word[order], probability[order], np.array([salt for salt, _ in by_salt], np.uint64), np.log([weight for _, weight in by_salt]).astype(np.float32))
    file = share_model(run, single, fitted)
    rest = fitted.where("others > 0").select(*REST)
    return Model(unknown, load_orders(SparkFiles.get(file)), file, None if rest.isEmpty() else rest, run)


def text_bytes_of(docs: DataFrame) -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def rest_key(words: np.ndarray, before: np.ndarray | np.uint64) -> np.ndarray:
    """Names what is not held: pairs, or words with one of the marks ``BEFORE`` and ``ALONE``."""
    return mix(words * np.uint64(0x9E3779B97F4A7C15) + before)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Names pairs so that those of one range of contexts stand together."""
    own = mix(words * np.uint64(0x9E3779B97F4A7C15) + contexts)
    return contexts >> RANGE_SHIFT << RANGE_SHIFT | own >> np.uint64(64 - int(RANGE_SHIFT))


def share_model(run: RunTables, single: Grams, fitted: DataFrame) -> str:
    """Write the model to one file, range after range, and offer it to all machines."""
    parts: list[list[bytes]] = [[x.tobytes()] for x in single]
    scales = [65535 / max(-(least or 0), 1.0) for least in fitted.agg(F.min("least_probability"), F.min("least_weight")).first()]
    counts = [np.zeros(1 << INDEX_BITS, np.int64) for _ in scales]
    stored = [([], [], []) for _ in scales]
    for i in range(RANGES):
        rows = fitted.where(F.col("range") == i).select(*FITTED).toArrow()
        for table, (keys, logs) in enumerate((FITTED[:2], FITTED[2:])):  # the languages of a range are merged
            key, log = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in ((keys, np.uint64), (logs, np.float32)))
            order = np.argsort(key)
            counts[table] += index_counts(key)
            for column, part in zip(stored[table], parts_of(key[order], log[order], scales[table]), strict=True):
                column.append(part.tobytes())
    for count, columns, scale in zip(counts, stored, scales, strict=True):
        parts += [[np.append(0, np.cumsum(count)).astype(np.uint32).tobytes()], *columns, [np.array([scale]).tobytes()]]
    name = f"{os.path.basename(run.root)}.model"
    sizes = np.array([sum(map(len, part)) for part in parts], np.uint64)
    run.write_bytes(name, sizes.tobytes(), *(piece for part in parts for piece in part))
    run.spark.sparkContext.addFile(f"{run.root}/{name}")
    return name


def load_orders(path: str) -> list[Grams | Pairs]:
    """The model's tables, mapped into memory: all tasks of a machine share them."""
    data = np.asarray(np.memmap(path, np.uint8, "r"))
    table = (np.uint32, np.uint32, np.uint8, np.uint16, np.float64)
    kinds = (np.uint64, np.float32, np.uint64, np.float32, *table, *table)
    ends = 8 * len(kinds) + np.cumsum(np.append(0, data[:8 * len(kinds)].view(np.uint64).astype(np.int64)))
    arrays = [np.frombuffer(data[a:b], kind) for a, b, kind in zip(ends, ends[1:], kinds, strict=False)]
    return [Grams(*arrays[:4]), Pairs(HashTable(*arrays[4:9]), HashTable(*arrays[9:]))]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    """The value of each wanted key, or what stands for a missing one."""
    if not len(keys):
        return np.broadcast_to(np.asarray(missing, np.float64), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class Scores(NamedTuple):
    """Log probability of each word by what is held of a model, the bounds of the documents, and what else to look up: keys, and the words they are for."""

    words: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    places: np.ndarray


def score_words(model: Model, texts: pa.Array, langs: pa.Array) -> Scores:
    """Score each word; not a number in a language that the model does not know."""
    grams, contexts, bounds = gram_hashes(texts, langs, len(model.orders))
    start = np.array([model.unknown.get(lang or "", np.nan) for lang in langs.to_pylist()])
    score = np.repeat(start, np.diff(bounds))
    known = ~np.isnan(score)
    single, *pairs = model.orders
    own = look_up(single.keys, single.log_probability, grams[0], np.nan)
    alone = np.isnan(own)
    score = np.where(alone, score + look_up(single.contexts, single.log_weight, contexts[0], 0.0), own)
    keys, places = [], []
    for table in pairs:
        weight, whole = table.log_weight.find(contexts[1], np.nan), table.log_probability.find(pair_keys(contexts[1], grams[0]), np.nan)
        apart = np.isnan(whole)
        score = np.where(apart, score + np.nan_to_num(weight), whole)
        for words, before, wanted in ((grams[0], contexts[1], apart), (contexts[1], BEFORE, apart & np.isnan(weight)), (grams[0], ALONE, apart & alone)):
            at = np.flatnonzero(wanted & known)
            keys.append(rest_key(words[at], before[at] if before is contexts[1] else before))
            places.append(at)
    return Scores(score, bounds, np.concatenate(keys or [grams[0][:0]]), np.concatenate(places or [bounds[:0]]))


def mean_scores(score: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean log probability of each text's words; not a number for one without words, or in a language that the model does not know."""
    counts = np.diff(bounds)
    # Each text is summed on its own, so that equal texts score the same wherever they stand.
    mean, some = np.full(len(counts), np.nan), counts > 0
    if some.any():
        mean[some] = np.add.reduceat(score, bounds[:-1][some]) / counts[some]
    return mean


def perplexities(model: Model, texts: pa.Array, langs: pa.Array) -> pa.Array:
    """Perplexity of each text by what is held of the model; null where there is no score."""
    score = score_words(model, texts, langs)
    mean = mean_scores(score.words, score.bounds)
    return pa.array(np.exp(-mean), mask=np.isnan(mean))


def _cut_keys(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view("u1").reshape(-1, 8)[:, 8 - KEY_BYTES:].tobytes()


def _joined_keys(column: pa.ChunkedArray) -> np.ndarray:
    cut = np.frombuffer(b"".join(column.to_pylist()), "u1").reshape(-1, KEY_BYTES)
    keys = np.zeros((len(cut), 8), "u1")
    keys[:, :KEY_BYTES] = cut
    return keys.view("<u8").ravel()


def text_scores(model: Model, docs: DataFrame, shards: int) -> DataFrame:
    """(text_key, score): the mean log probability of the words of each different text, for (text_key, text, lang) rows.

    Texts are scored by what machines hold of the model where they are read.  What
    the other words and pairs add is looked up in ``shards`` parts of their hashes,
    and goes back to the batch of texts that asked for it.  Texts without words, and
    those in a language that the model does not know, have no row.
    """
    held = Model(model.unknown, [], model.file)
    whole = model.rest is None
    # Of a batch: its texts, with their words and scores; or the places of texts in it, with the keys that they ask for.  Without a batch: keys and scores that the model offers.
    kinds = {"shard": pa.int32(), "batch": pa.int64(), "texts": pa.binary(), "places": pa.binary(), "lengths": pa.binary(), "keys": pa.binary(), "scores": pa.binary()}
    schema = "shard int, batch bigint, texts binary, places binary, lengths binary, keys binary, scores binary"

    def rows(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, pa.schema(list(kinds.items())))

    def deal(keys: np.ndarray) -> np.ndarray:
        return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = held._replace(orders=load_orders(SparkFiles.get(held.file)))
        for number, batch in enumerate((batch for batch in batches if len(batch)), TaskContext.get().partitionId() << 32):
            means, sizes, keys, places = [], [], [], []
            for i in range(0, len(batch), BATCH_TEXTS):
                score = score_words(mapped, batch["text"].slice(i, BATCH_TEXTS), batch["lang"].slice(i, BATCH_TEXTS))
                means.append(mean_scores(score.words, score.bounds))
                sizes.append(np.diff(score.bounds))
                keys.append(score.keys)
                places.append(i + np.searchsorted(score.bounds, score.places, "right") - 1)
            found = [{"shard": number % shards, "batch": number, "texts": batch["text_key"].to_numpy().tobytes(),
                      "lengths": np.concatenate(sizes).astype("<u4").tobytes(), "scores": np.concatenate(means).tobytes()}]
            if not whole:
                key = np.concatenate(keys)
                place = deal(key) * len(batch) + np.concatenate(places)  # by shard, then by text
                order = np.argsort(place)
                key, (own, lengths) = key[order], np.unique(place, return_counts=True)
                ends = np.append(0, np.cumsum(lengths))
                used, first = np.unique(own // len(batch), return_index=True)
                found += [{"shard": shard, "batch": number, "places": (own[i:j] % len(batch)).astype("<u4").tobytes(),
                           "lengths": lengths[i:j].astype("<u4").tobytes(), "keys": _cut_keys(key[ends[i]:ends[j]])}
                          for shard, i, j in zip(used.tolist(), first.tolist(), [*first.tolist(), len(own)][1:], strict=True)]
            yield rows(found)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(*(batch[name].to_pylist() for name in REST), strict=True):
                keys, scores = np.frombuffer(key, np.uint64), np.frombuffer(value, np.float32)
                shard = deal(keys)
                order = np.argsort(shard)
                used, first = np.unique(shard[order], return_index=True)
                yield rows([{"shard": number, "keys": _cut_keys(keys[order[i:j]]), "scores": scores[order[i:j]].tobytes()}
                            for number, i, j in zip(used.tolist(), first.tolist(), [*first.tolist(), len(keys)][1:], strict=True)])

    def answer(shard: pa.Table) -> pa.Table:
        offered, asked = shard.filter(pc.is_null(shard["batch"])), shard.filter(pc.is_valid(shard["batch"]))
        keys, scores = _joined_keys(offered["keys"]), np.frombuffer(b"".join(offered["scores"].to_pylist()), np.float32)
        order = np.argsort(keys)
        keys, scores = keys[order], scores[order]
        answers = []
        for row in range(len(asked)):
            if asked["places"][row].is_valid:
                lengths = np.frombuffer(asked["lengths"][row].as_py(), "<u4").astype(np.int64)
                found = look_up(keys, scores, _joined_keys(asked["keys"].slice(row, 1)), 0.0)
                answers.append(np.add.reduceat(found, np.cumsum(lengths) - lengths).astype(np.float32).tobytes())
            else:
                answers.append(asked["scores"][row].as_py())
        return pa.table([asked["batch"], asked["texts"], asked["places"], asked["lengths"], pa.array(answers, pa.binary())],
                        names=["batch", "texts", "places", "lengths", "scores"])

    def gather(batch: pa.Table) -> pa.Table:
        own, answers = batch.filter(pc.is_valid(batch["texts"])), batch.filter(pc.is_valid(batch["places"])).select(["places", "scores"])
        texts, sizes, score = (np.frombuffer(own[name][0].as_py(), kind) for name, kind in (("texts", np.int64), ("lengths", "<u4"), ("scores", np.float64)))
        more = np.zeros(len(texts))
        for places, found in zip(*(column.to_pylist() for column in answers.columns), strict=True):
            more[np.frombuffer(places, "<u4")] += np.frombuffer(found, np.float32)  # a text has one place in each row
        some = ~np.isnan(score)
        return pa.table({"text_key": texts[some], "score": score[some] + more[some] / sizes[some]})
    dealt = docs.mapInArrow(ask, schema)
    if not whole:
        dealt = dealt.unionByName(model.rest.mapInArrow(offer, schema))
    answers = dealt.groupBy("shard").applyInArrow(answer, "batch bigint, texts binary, places binary, lengths binary, scores binary")
    # Copies of a text may differ in the last digit, by the order in which they were summed.
    return answers.groupBy("batch").applyInArrow(gather, "text_key bigint, score double").groupBy("text_key").agg(F.min("score").alias("score"))


def is_long(text: str):
    """Whether a text has ``LONG_WORDS`` words; no more of it than those is read."""
    word = WHITE_SPACE.replace("[", "[^", 1) + "+"
    return F.coalesce(F.col(text).rlike(f"^(?:{WHITE_SPACE}+)?(?:{word}{WHITE_SPACE}+){{{LONG_WORDS - 1}}}{word}"), F.lit(False))


class Verdicts(NamedTuple):
    """Each document's perplexity (doc_id, lang, text_hash, long, perplexity), and the most that is allowed.

    Thresholds are those of (language, long), and of (language, None) for all lengths.
    """

    scores: DataFrame
    thresholds: dict[tuple[str, bool | None], float]

    def table(self) -> DataFrame:
        """The scores with their thresholds, and whether each document is kept."""
        most = F.when(F.lit(False), F.lit(None).cast("double"))
        for (lang, long), threshold in sorted(self.thresholds.items(), key=lambda item: item[0][1] is None):
            most = most.when((F.col("lang") == lang) & (F.lit(True) if long is None else F.col("long") == long), F.lit(threshold))
        return self.scores.withColumn("threshold", most).withColumn(
            "kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> Verdicts:
    """Train on all documents labelled good and not toxic, and take the thresholds from them too.

    Each text is scored by the model of the half that it is not in; equal texts
    are in the same half.  ``docs`` has doc_id, text and lang; ``labels`` has
    doc_id, quality and toxic.
    """
    run = RunTables(docs.sparkSession, "quality")
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    trusted = run.keep(labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct(), "trusted")
    chosen = run.keep(rows_with(docs, trusted, "doc_id"), "training")
    text_hash, text_key = F.xxhash64("text"), F.xxhash64("text", "lang").alias("text_key")
    shards = text_bytes_of(docs) // LOOKUP_BYTES + 1
    parts = min(PARTS, shards)
    scored = []
    with small_batches(docs.sparkSession):
        for half in range(2):
            model = train(chosen.where(F.pmod(text_hash, F.lit(2)) == half))
            if half:
                run.drop("training")
            for part in range(1 - half, 2 * parts, 2):  # those of the other half
                own = docs.where(F.pmod(text_hash, F.lit(2 * parts)) == part).select(text_key, "text", "lang")
                scored.append(run.keep(text_scores(model, own, shards), "text-scores"))
            model.tables.drop("fitted")
    scores = run.keep(docs.select("doc_id", "lang", text_hash.alias("text_hash"), text_key, is_long("text").alias("long")).join(
        reduce(DataFrame.unionByName, scored), "text_key", "left"), "scores")
    scores = scores.select("doc_id", "lang", "text_hash", "long", F.exp(-F.col("score")).alias("perplexity"))
    # Counts by step of log perplexity are few, and do not depend on how rows were dealt out.
    step = F.ceil(F.log("perplexity") * LOG_STEPS)
    lengths = F.explode(F.array("long", F.lit(None).cast("boolean"))).alias("long")
    steps = scores.join(trusted, "doc_id").where("perplexity IS NOT NULL").select("lang", step.alias("step"), lengths).groupBy(
        "lang", "long", "step").count()
    alike = Window.partitionBy("lang", "long")
    texts = F.sum("count").over(alike)
    reached = F.sum("count").over(alike.orderBy("step")) >= quantile * texts
    most = steps.select("lang", "long", "step", texts.alias("texts"), reached.alias("reached")).where(
        F.col("reached") & (F.col("long").isNull() | (F.col("texts") >= LEAST_TEXTS))).groupBy("lang", "long").agg(
        F.exp(F.min("step") / LOG_STEPS).alias("most"))
    return Verdicts(scores, {(row["lang"], row["long"]): row["most"] for row in most.collect()})


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Documents without words, and those in a language without trusted text, are
    kept: nothing speaks against them.  Null labels count as not trusted.  Rows
    that share a doc_id, or have none, are judged each by its own text.
    """
    run = RunTables(docs.sparkSession, "quality")

    def own(text_hash: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), F.coalesce("lang", F.lit("")), text_hash.cast("string"))
    rejected = judge_documents(docs, labels, **options).table().where("NOT kept").select(own(F.col("text_hash")).alias("own")).distinct()
    return rows_without(docs, run.keep(rejected, "rejected"), "own", own(F.xxhash64("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against the trusted ones, and say which are good enough to train on."""
    return judge_documents(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")).table().drop("text_hash")
