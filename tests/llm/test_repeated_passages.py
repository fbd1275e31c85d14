"""Passage removal against a plain version that compares word sequences."""

from __future__ import annotations

import random
import re

import pytest

from framelearn.llm import repeated_passages


def _plain(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (key, _), word in zip(rows, words):
        for i in range(len(word) - length + 1):
            window = tuple(word[i:i + length])
            first[window] = min(first.get(window, key), key)
    result = []
    for (key, _), word in zip(rows, words):
        gone = {j for i in range(len(word) - length + 1) if first[tuple(word[i:i + length])] < key for j in range(i, i + length)}
        result.append((key, len(word), len(gone), " ".join(w for j, w in enumerate(word) if j not in gone)))
    return sorted(result)


@pytest.fixture
def rows():
    rng = random.Random(3)
    text = [" ".join(rng.choices("abcdefg", k=40)) for _ in range(12)]
    passage = "one passage  that\tmany documents\nshare é 中文 in full"
    odd = [None, "", " \n\t", "short", "a b a b a b a b a b", passage]
    shared = [f"{t} {passage} {t[:9]}" for t in text]
    long = [" ".join(rng.choices(["long", "words", passage], k=900))]
    texts = odd + text + shared + shared[:3] + long
    keys = rng.sample(range(-50, 500), len(texts))
    rows = list(zip(keys, texts))
    return rows + [rows[7], (keys[8], texts[9])]  # a repeated row, and a key with two texts


@pytest.mark.parametrize("length", [5, 13])
def test_equals_the_plain_version(spark, rows, length, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 500)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id int, text string, kept string").repartition(5)
    found = repeated_passages.remove(docs, length)
    assert sorted(map(tuple, found.collect())) == _plain(rows, length)


def test_a_crowded_sketch_loses_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEGMENT_BITS", 3)
    monkeypatch.setattr(repeated_passages, "CELL_BITS", 4)
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    assert sorted(map(tuple, repeated_passages.remove(docs, 6).collect())) == _plain(rows, 6)


def test_rows_without_key_come_last(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (3, text), (None, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove(docs).collect()) == [(0, 20), (0, 20), (3, 0)]


def test_empty_table(spark):
    assert repeated_passages.remove(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
