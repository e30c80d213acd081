"""Fingerprints whose likeness follows the edit distance of whole texts.

A randomised edit embedding walks through a text.  At every step it writes the
character it stands on, and a random bit, which depends on the step and the
character, tells whether to move on.  All texts share these bits, so two walks
that part at an edit soon fall into step again: few edits change few of the
written characters.  A fingerprint samples the written characters at random
steps, and the share of samples on which two fingerprints agree is their likeness.

To find near texts, samples are joined into bands.  Texts that share a band are
verified by their whole fingerprints.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.tables import RunTables, documents_of, text_or_empty
from orderlake.llm.words import mix

#: Samples in a fingerprint, of eight bits each, and samples in a band.
SAMPLES = 128
BAND = 4
#: Characters that one sample covers: a single one often agrees by chance.
RUN = 4
#: Near texts agree in at least this share of samples.
NEAR = 0.5
#: Steps after which the random moves repeat.
PERIOD = 1 << 14
#: Steps between two looks at which texts have ended.
STRIDE = 64
BATCH_TEXTS = 4000
#: Bytes of text in one range of doc_ids.
RANGE_BYTES = 12 << 20

_random = np.random.Generator(np.random.PCG64(67))
_MOVES = _random.integers(0, 2, (PERIOD, 256), dtype=np.uint8)
_SEEDS = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64)


class SampledSteps:
    """For each step of a walk, the samples that are taken there.

    Each sample keeps the step with the least random number so far.  When a walk
    ends, its samples are spread evenly over it, and a walk of nearly the same
    length has most of them at the same steps.
    """

    def __init__(self):
        self.steps: dict[int, np.ndarray] = {}
        self.known = 0
        self.least = np.full(SAMPLES, ~np.uint64(0))

    def up_to(self, step: int) -> None:
        while self.known <= step:
            steps = np.arange(self.known, self.known + 4096, dtype=np.uint64)
            numbers = mix(steps[None] * np.uint64(0x9E3779B97F4A7C15) ^ _SEEDS[:, None])
            before = np.minimum.accumulate(np.concatenate([self.least[:, None], numbers], 1), 1)
            sample, at = np.nonzero(numbers < before[:, :-1])
            for i in np.unique(at).tolist():
                self.steps[self.known + i] = sample[at == i]
            self.least, self.known = before[:, -1], self.known + 4096


_SAMPLED = SampledSteps()


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each whole text: one row of SAMPLES bytes."""
    found = np.zeros((len(texts), SAMPLES), np.uint8)
    length = np.array([len(text) for text in texts], np.int64)
    padding = "\0" * (STRIDE + RUN)
    points = np.frombuffer(padding.join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    start = np.cumsum(length + len(padding)) - length - len(padding)
    hashed = mix(points.astype(np.uint64))
    symbols = (hashed >> np.uint64(56)).astype(np.uint8)
    walking = np.argsort(-length, kind="stable")
    walking = walking[length[walking] > 0]
    at, end = start[walking], (start + length)[walking]
    step = 0
    while len(walking):
        _SAMPLED.up_to(step + STRIDE)
        for _ in range(STRIDE):
            if (samples := _SAMPLED.steps.get(step)) is not None:
                here = np.flatnonzero(at < end)
                value = np.zeros(len(here), np.uint64)
                for i in range(RUN):
                    value = value * np.uint64(0xD1342543DE82EF95) + hashed[at[here] + i]
                found[walking[here][:, None], samples] = (mix(value) & np.uint64(0xFF)).astype(np.uint8)[:, None]
            at += _MOVES[step % PERIOD][symbols[at]]
            step += 1
        more = at < end
        if not more.all():
            walking, at, end = walking[more], at[more], end[more]
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of samples on which the fingerprints of each row agree."""
    return (left == right).mean(1)


def fingerprint_texts(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id and fingerprint (binary).  Null texts count as empty."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BATCH_TEXTS) for i in range(0, len(batch), BATCH_TEXTS)):
                rows = [row.tobytes() for row in fingerprints(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.binary())], names=["doc_id", "fingerprint"])
    return frame.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")).mapInArrow(
        walk, "doc_id bigint, fingerprint binary")


def near_text_classes(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) of documents that are near others by edit distance.

    Texts that share a band of samples are compared with the first of them by
    their whole fingerprints, and connected if they agree in half the samples.
    Documents without near ones, and those without a doc_id, are not listed.
    """
    run = RunTables(frame.sparkSession, "edit-fingerprints")
    marked = run.keep(fingerprint_texts(frame.where(F.col(doc_id).isNotNull()), doc_id, text), "fingerprints")
    bands = F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substring("fingerprint", i * BAND + 1, F.lit(BAND))))
    banded = run.keep(marked.select("doc_id", F.explode(bands).alias("band")), "bands")
    first = run.keep(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-of-band")
    pairs = banded.join(first, "band").where("doc_id <> first").select("doc_id", "first").distinct()

    @F.arrow_udf("double")
    def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
        both = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, SAMPLES) for side in (left, right)]
        return pa.array(likeness(*both))
    compared = pairs.join(marked, "doc_id").join(marked.select(F.col("doc_id").alias("first"), F.col("fingerprint").alias("other")), "first")
    near = compared.where(agreement("fingerprint", "other") >= NEAR).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(run, near).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))


def with_following(frame: DataFrame) -> DataFrame:
    """Deal (doc_id, text) rows into ranges of doc_ids, each with the row that follows it.

    The row that follows has the next smaller doc_id; after the smallest comes
    the largest.  Adds ``part``, and ``guest``: true for the row that only follows.
    """
    size, rows = frame.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    parts = max(1, min(rows, math.ceil(size / RANGE_BYTES)))
    cuts = frame.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts[:parts - 1], np.int64))

    @F.arrow_udf("int")
    def part_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, doc_ids.to_numpy(zero_copy_only=False)).astype(np.int32))
    ends = frame.select("doc_id").groupBy(part_of("doc_id").alias("part")).agg(F.max("doc_id").alias("last")).orderBy("part").collect()
    # One id for each range: its largest document also follows the smallest one of the next range.
    follows = {row["last"]: ends[(i + 1) % len(ends)]["part"] for i, row in enumerate(ends)}

    @F.arrow_udf("array<int>")
    def places(doc_ids: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, doc_ids.to_numpy(zero_copy_only=False)).tolist()
        return pa.array([[part, follows[doc_id]] if doc_id in follows else [part]
                         for part, doc_id in zip(own, doc_ids.to_pylist(), strict=True)], pa.list_(pa.int32()))
    return frame.select("doc_id", "text", F.posexplode(places("doc_id")).alias("place", "part")).select(
        "doc_id", "text", "part", (F.col("place") == 1).alias("guest"))


def compare_edited(part: pa.Table) -> pa.Table:
    """Fingerprint a range's texts, and each with its last third replaced from the row that follows."""
    rows = sorted(zip(part["guest"].to_pylist(), (-x for x in part["doc_id"].to_pylist()), part["text"].to_pylist(), strict=True))
    own = sum(not guest for guest, _, _ in rows)
    texts = [text for _, _, text in rows[:own + 1]]
    edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for text, after in zip(texts, texts[1:], strict=False)]
    marks = np.concatenate([fingerprints(both[i:i + BATCH_TEXTS]) for both in (texts, edited) for i in range(0, len(both), BATCH_TEXTS)])
    plain, after, changed = marks[:own], marks[1:own + 1], marks[own + 1:]
    return pa.table({
        "doc_id": pa.array([-doc_id for _, doc_id, _ in rows[:own]], pa.int64()),
        "n_chars": pa.array([len(text) for text in texts[:own]], pa.int64()),
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": [row.tobytes().hex() for row in plain],
        "edited_fingerprint": [row.tobytes().hex() for row in changed],
        "near_edited": likeness(plain, changed),
        "near_next": likeness(plain, after),
    })


def edit_likeness(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike the fingerprints of each text, of its edited form and of the next document are.

    The edited form has the last third of a text's characters replaced by as many
    of the first characters of the next document, in falling order of doc_id.
    Null texts count as empty.  Rows without a doc_id come last.  An empty table
    gives an empty result.
    """
    none = -(1 << 62)
    docs = frame.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(none)).alias("doc_id"), text_or_empty(text).alias("text"))
    compared = with_following(docs).groupBy("part").applyInArrow(
        compare_edited, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                        "near_edited double, near_next double")
    return compared.withColumn("doc_id", F.nullif("doc_id", F.lit(none)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, and measure how well fingerprints tell an edited text from another one."""
    return edit_likeness(documents_of(spark, data_dir))
