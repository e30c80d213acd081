"""URL filter over a sorted array of rule digests.

Rules such as ``example.com/en/`` are keyed by 64-bit xxhash digests.  The sorted
keys, and the rules themselves, form one file in the shared folder.  Each machine
fetches a copy and memory-maps it, so all tasks on it share the same pages.  A
batch of URLs is probed with one vectorised binary search, and each hit is
confirmed by comparing the whole rule, so colliding digests do no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import RunTables

#: The most bytes of rules that one index takes: it has to fit on each machine.
MOST_RULE_BYTES = 1 << 30

#: (rule, verdict): languages and sites that the corpus takes or leaves.
LANGUAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleIndex(NamedTuple):
    """Where the index file is, and what bounds the keys to look up for a URL."""

    file: str
    path_lengths: list[int]
    most_labels: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def digest(key: str) -> int:
    return xxhash.xxh64_intdigest(key.encode())


def build_index(spark: SparkSession, rules: list[tuple[str, str]]) -> RuleIndex:
    """Sort the rules by digest into one file and offer it to all machines.

    Of a rule that is given both as allow and as block, block counts.
    """
    verdicts = {rule: verdict for rule, verdict in sorted(rules)}
    order = sorted((digest(rule), rule) for rule in verdicts)
    texts = [rule.encode() for _, rule in order]
    if sum(map(len, texts)) > MOST_RULE_BYTES:
        raise ValueError(f"the rules take more than {MOST_RULE_BYTES} bytes; split them into several filters")
    parts = [np.array([len(order)], "<u8"), np.array([key for key, _ in order], "<u8"),
             np.cumsum([0, *map(len, texts)]).astype("<u8"),
             np.array([verdicts[rule] == "block" for _, rule in order], "u1"), np.frombuffer(b"".join(texts), "u1")]
    run = RunTables(spark, "url-filter")
    name = f"{os.path.basename(run.root)}.index"
    run.write_bytes(name, b"".join(part.tobytes() for part in parts))
    spark.sparkContext.addFile(f"{run.root}/{name}")
    hosts, paths = zip(*(rule.partition("/")[::2] for rule in verdicts), strict=True) if verdicts else ((), ())
    return RuleIndex(name, sorted({len(path) + 1 for path in paths}), max((host.count(".") + 1 for host in hosts), default=0))


class MappedRules:
    """The memory-mapped index."""

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        count = int(data[:8].view("<u8")[0])
        self.keys = data[8:8 + 8 * count].view("<u8")
        self.ends = data[8 + 8 * count:16 + 16 * count].view("<u8")
        self.blocks = data[16 + 16 * count:16 + 17 * count]
        self.texts = data[16 + 17 * count:]

    def find(self, wanted: list[str]) -> np.ndarray:
        """The number of each wanted rule, or -1."""
        digests = np.array([digest(rule) for rule in wanted], np.uint64)
        at = np.searchsorted(self.keys, digests)
        found = np.full(len(wanted), -1)
        for i in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == digests)).tolist() \
                if len(self.keys) else ():
            text, place = wanted[i].encode(), int(at[i])
            while place < len(self.keys) and self.keys[place] == digests[i]:  # rules that share a digest stand together
                if self.texts[self.ends[place]:self.ends[place + 1]].tobytes() == text:
                    found[i] = place
                    break
                place += 1
        return found


def fitting_keys(host: str, path: str, index: RuleIndex) -> list[str]:
    """Every rule that would fit the URL, longest first; of equal ones, the longer host first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(max(0, len(labels) - index.most_labels), len(labels))]
    keys = [(host, path[:length]) for host in hosts for length in index.path_lengths if len(path) >= length]
    return ["".join(key) for key in sorted(keys, key=lambda k: (-len(k[0]) - len(k[1]), -len(k[0])))]


def judge_urls(frame: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per input row: page_id, host, path, rule and verdict.

    A rule (``host/path``) fits its host and all subdomains, if the URL's path
    starts with the rule's.  The longest one decides.  A URL that no rule fits
    is not on the list, and allowed; ``rule`` is then null.  A null URL, or one
    without ``://``, has an empty host and path.
    """
    index = build_index(frame.sparkSession, rules)
    host, path = host_and_path(F.col(url))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = MappedRules(SparkFiles.get(index.file))
        for batch in batches:
            keys = [fitting_keys(*pair, index) for pair in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            ends = np.cumsum([0, *map(len, keys)])
            found = mapped.find([key for own in keys for key in own])
            rule, verdict = [], []
            for own, start, end in zip(keys, ends, ends[1:], strict=False):
                hits = np.flatnonzero(found[start:end] >= 0)
                rule.append(own[hits[0]] if len(hits) else None)
                verdict.append("block" if len(hits) and mapped.blocks[found[start + hits[0]]] else "allow")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])
    pages = frame.select(F.col(page_id).cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    return pages.mapInArrow(probe, "page_id bigint, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page by its address, before its text is extracted."""
    return judge_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), LANGUAGE_RULES)
