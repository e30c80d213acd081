"""Quality rules on lines: remove those that many documents of a host repeat.

Menus, notices and other boilerplate stand on their own lines, in document after
document of one host.  Each line is normalised and hashed together with its
host, and the different texts that hold it are counted.  Lines above the limit
are removed, and documents that lose too much by it are rejected.  Copies of one
text count once: finding those is the task of deduplication.

A few measures of each text alone reject documents that are too short, or repeat
themselves, whatever other documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.membership import join_frequent, rows_with, rows_without
from orderlake.llm.tables import RunTables, documents_of, text_or_empty
from orderlake.llm.words import documents_at, mix, ngram_hashes, text_bytes, word_hashes

#: A line may stand in so many different texts of a host, or in this share of the host's texts if that is more.
MOST_TEXTS = 10
MOST_SHARE = 0.001
#: A document is depleted if removing lines leaves less than this share of its words.
LEAST_LEFT = 0.5
#: Documents with fewer words are rejected.
LEAST_WORDS = 20
#: Words in the windows that are looked for again in their own text, and the most percent of words that repeated ones may cover.
REPEAT_WINDOW = 8
MOST_REPEATED = 30
BATCH_TEXTS = 500

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Bytes that start a character of a word: no white space, and no continuation byte.
_STARTS_CHARACTER = ~np.isin(np.arange(256), [32, *range(9, 14)]) & (np.arange(256) & 0xC0 != 0x80)

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words, count: int) -> np.ndarray:
    """For each text, how many words lie in windows that the text has at least twice."""
    windows, at = ngram_hashes(words, REPEAT_WINDOW)
    document = documents_at(words.bounds)
    keys = mix(windows ^ mix(document[at].astype(np.uint64) + np.uint64(1)))
    in_order = np.sort(keys)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return np.zeros(count, np.int64)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    starts = at[twice[place] == keys]
    change = np.zeros(len(document) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(document[covered], minlength=count)


def line_hash(line: bytes, host: int) -> int:
    """Names a line of a host, whatever the case of A-Z and its white space; 0 without words."""
    words = line.lower().split()
    return xxhash.xxh64_intdigest(b" ".join(words), host) - (1 << 63) if words else 0


def line_table(text: bytes, host: int) -> tuple[int, list[int], list[int]]:
    """How many lines repeat an earlier one, and the hash and number of words of each different normalised line."""
    seen, repeats, lines = set(), 0, {}
    for line in text.split(b"\n"):
        if key := line_hash(line, host):
            repeats += line in seen
            seen.add(line)
            lines[key] = lines.get(key, 0) + len(line.split())
    return repeats, list(lines), list(lines.values())


def without_lines(text: bytes, host: int, removed: list[int]) -> bytes:
    """The text without the lines of those hashes."""
    removed = set(removed)
    return b"\n".join(line for line in text.split(b"\n") if line_hash(line, host) not in removed)


def host_salts(hosts: pa.Array) -> list[int]:
    """What sets the lines of one host apart from those of others."""
    return [xxhash.xxh64_intdigest(host) for host in hosts.to_pylist()]


def measure_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Measure each text, and list its lines."""
    texts, count = batch["text"], len(batch)
    data, offsets = text_bytes(texts)

    def tally(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])[offsets])
    words = word_hashes(texts)
    found = list(map(line_table, texts.cast(pa.binary()).to_pylist(), host_salts(batch["host"])))
    repeats, lines, line_words = zip(*found, strict=True) if found else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["host"], batch["text_digest"], pa.array(np.diff(words.bounds)), pa.array(tally(_STARTS_CHARACTER)),
         pa.array(tally(_IS_SYMBOL)), pa.array(repeats, pa.int64()), pa.array(repeated_words(words, count)),
         pa.array(lines, pa.list_(pa.int64())), pa.array(line_words, pa.list_(pa.int64()))],
        names=["doc_id", "host", "text_digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines", "line_words"])


def _host(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def _measured(run: RunTables, docs: DataFrame) -> DataFrame:
    """Measures and lines of (doc_id, text, host) rows."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                yield measure_texts(batch.slice(i, BATCH_TEXTS))
    return run.keep(docs.withColumn("text_digest", F.md5("text")).mapInArrow(
        measure, f"doc_id bigint, host string, text_digest string, {MEASURES}, lines array<bigint>, line_words array<bigint>"), "measures")


def common_lines(run: RunTables, measured: DataFrame) -> DataFrame:
    """(host, text_digest, line, words): the lines above the limit, in each different text that holds them."""
    texts = run.keep(measured.where("n_words > 0").groupBy("host", "text_digest").agg(
        F.first(F.struct("lines", "line_words")).alias("of")).select("host", "text_digest", "of.*"), "texts")
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    held = texts.select("host", "text_digest", F.explode(F.arrays_zip("lines", "line_words")).alias("at")).select(
        "host", "text_digest", F.col("at.lines").alias("line"), F.col("at.line_words").alias("words"))
    counts = held.groupBy("line").agg(F.first("host").alias("host"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") > MOST_TEXTS)
    common = run.keep(join_frequent(counts, hosts, "host", "host_texts").where(F.col("texts") > MOST_SHARE * F.col("host_texts")).select("line", "texts"), "common")
    return join_frequent(held, common, "line", "texts").drop("texts")


def judge_lines(frame: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per input row: its measures, and whether it is kept.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines that equal an earlier one), n_repeat_words (words in
    8-word windows that the text has at least twice), base_failed, n_common_words
    (words in lines that too many texts of the host hold) and kept.  Null texts
    count as empty and fail.  Rows without a host form one host.  Rows that
    repeat a doc_id, or have none, are judged each by its own text.
    """
    run = RunTables(frame.sparkSession, "line-rules")
    measured = _measured(run, frame.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"), _host(host).alias("host")))
    lost = run.keep(common_lines(run, measured).groupBy("host", "text_digest").agg(F.sum("words").alias("n_common_words")), "lost-words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    common = F.coalesce("n_common_words", F.lit(0))
    return measured.drop("lines", "line_words").join(lost, ["host", "text_digest"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), common.alias("n_common_words"),
        (~failed & (F.col("n_words") - common >= LEAST_LEFT * F.col("n_words"))).alias("kept"))


def remove_common_lines(frame: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``frame`` without the lines that too many texts of their host hold.

    All else stays as it is, other columns and null texts included.
    """
    run = RunTables(frame.sparkSession, "common-lines")
    docs = frame.select(F.lit(None).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"), _host(host).alias("host"))
    removed = run.keep(common_lines(run, _measured(run, docs)).groupBy(F.concat_ws(":", "text_digest", "host").alias("own")).agg(
        F.collect_list("line").alias("removed")), "removed")
    own = F.concat_ws(":", F.md5(F.col(text)), _host(host))

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, hosts: pa.Array, lines: pa.Array) -> pa.Array:
        kept = map(without_lines, texts.cast(pa.binary()).to_pylist(), host_salts(hosts), lines.to_pylist())
        return pa.array(kept, pa.binary()).cast(pa.string())
    concerned = rows_with(frame, removed.select("own"), "own", own).select(F.struct("*").alias("row"), own.alias("own"), _host(host).alias("host"))
    changed = concerned.join(removed, "own").select(F.col("row").withField(text, cleaned(F.col(f"row.{text}"), "host", "removed")).alias("row"))
    return rows_without(frame, removed.select("own"), "own", own).unionByName(changed.select("row.*"))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by their own repetition and by what they share with others of their source."""
    return judge_lines(documents_of(spark, data_dir))
