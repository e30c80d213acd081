"""Phrase mining, lexical search and line rules against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import lexical_search, line_rules


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def rows_of(frame):
    return {tuple(row) for row in frame.collect()}


def phrases_by_hand(docs, least, most):
    n, f = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + size])) for size in range(1, 5) for i in range(len(words) - size + 1))
    found = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    absorbed = {(lang, phrase[i:i + size]) for (lang, phrase), a in found.items() for size in range(2, len(phrase)) for i in range(len(phrase) - size + 1)
                if 100 * a >= 80 * found[lang, phrase[i:i + size]]}
    ranked = defaultdict(list)
    for (lang, phrase), a in found.items():
        if (lang, phrase) not in absorbed:
            score, k = min((2_000_000 * a // (f[lang, phrase[:k]] + f[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), f[lang, phrase[:k]], f[lang, phrase[k:]]))
    return {(lang, i, phrase.decode(), -a, left, right, n[lang], -score)
            for lang, rows in ranked.items() for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def search_by_hand(docs, queries, most):
    held = {doc_id: Counter(TERM.findall(lower(text))) for doc_id, text in docs}
    n = {doc_id: sum(terms.values()) for doc_id, terms in held.items()}
    count, length = sum(map(bool, n.values())), sum(n.values())
    df = Counter(term for terms in held.values() for term in terms)
    found = set()
    for item, text in queries:
        scores = []
        for doc_id, terms in held.items():
            m = 100 - 90 + 90 * n[doc_id] * count // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[term] + 1))) * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
                        for term in set(TERM.findall(lower(text))) if terms[term])
            scores += [(-score, doc_id)] if score > 0 else []
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("at_once", [1_000, 7])
def test_search(spark, table, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)  # the smaller number takes several passes
    draw = random.Random(7)
    words = [f"w{i}" for i in range(90)] + ["Zażółć", "e-mail", "A1"]
    texts = [*odd_texts, *(" ".join(draw.choices(words, k=draw.randrange(1, 80))) for _ in range(300))]
    texts += texts[20:60]  # copies tie
    asked = [None, "", "...", "no such-term", "one", "zażółć W1", " ".join(words), *(" ".join(draw.choices(words, k=draw.randrange(1, 12))) for _ in range(15))]
    queries = spark.createDataFrame([(i, text, 1) for i, text in enumerate(asked)], "item_id bigint, text string, score int")
    got = rows_of(lexical_search.search_documents(table(texts).repartition(4), queries))
    assert got == search_by_hand(list(enumerate(texts)), list(enumerate(asked)), 10) and len(got) > 150


def test_search_of_nothing(spark, table):
    queries = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert lexical_search.search_documents(table([]), queries).collect() == []
    assert lexical_search.search_documents(table(["one"]), queries.limit(0)).collect() == []


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i:i + 8])].append(i)
    repeated = {j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_of_texts(table, odd_texts, words):
    texts = [*odd_texts, words(0, 40) + " " + words(5, 9) + "\n# a|b", (words(0, 9) + "\n") * 3 + words(0, 9) + " \n", words(0, 10) + "é ★ " + words(0, 30)]
    got = {row.doc_id: row for row in line_rules.judge_lines(table(texts)).collect()}
    assert {i: tuple(got[i])[1:7] for i in got} == {i: measures_by_hand(text) for i, text in enumerate(texts)}


def test_common_lines_of_a_host_go_and_depleted_documents_with_them(spark, words):
    menu = "  HOME  about us\tcontact " + words(0, 10)
    rows = [(i, words(100 * i, 30) + "\n" + (menu if i % 2 else menu.lower()) + "\n" + words(100 * i + 30, 30), "a") for i in range(1, 12)]
    rows += [(20 + i, menu + "\n" + words(5000 + 10 * i, 10), "a") for i in range(3)]     # little else
    rows += [(30 + i, menu + "\n" + words(7000 + 40 * i, 40), "b") for i in range(10)]    # within the limit on this host
    rows += [(40 + i, words(9000, 30) + "\n" + words(9100, 30), None) for i in range(20)]  # copies count once
    frame = spark.createDataFrame([(*row, 5) for row in rows], "doc_id bigint, text string, source string, texts int").repartition(3)
    got = {row.doc_id: row for row in line_rules.judge_lines(frame).collect()}
    assert len(got) == len(rows) and {i for i in got if not got[i].kept} == {20, 21, 22}
    assert {i for i in got if got[i].n_common_words} == {*range(1, 12), 20, 21, 22} and got[1].n_common_words == 14
    cleaned = {row.doc_id: row for row in line_rules.remove_common_lines(frame).collect()}
    assert len(cleaned) == len(rows)
    for doc_id, text, source in rows:
        kept = [line for line in text.split("\n") if source != "a" or "about" not in line]
        assert (cleaned[doc_id].text, cleaned[doc_id].source, cleaned[doc_id].texts) == ("\n".join(kept), source, 5)


def test_line_rules_on_rows_without_text_or_host(spark):
    frame = spark.createDataFrame([(1, None, None), (None, None, "a"), (1, "", None)], "doc_id bigint, text string, source string")
    assert [row.kept for row in line_rules.judge_lines(frame).collect()] == [False] * 3
    assert line_rules.judge_lines(frame.limit(0)).collect() == []
    assert sorted(map(tuple, line_rules.remove_common_lines(frame).collect()), key=str) == sorted(map(tuple, frame.collect()), key=str)
