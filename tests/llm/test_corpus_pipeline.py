"""The corpus pipeline on odd documents: what goes, what stays, what is packed."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the cat sat on a mat and then it ran far away over old green hills to see some new town by night".split()


@pytest.fixture
def rows():
    rng = random.Random(9)
    clean = [" ".join(rng.choices(WORDS, k=rng.randint(90, 160))) for _ in range(40)]
    texts = [*enumerate(clean), (None, " ".join(rng.choices(WORDS, k=100))), (None, " ".join(rng.choices(WORDS, k=110)))]
    copies = [(0, clean[0]), (100, clean[1]), (101, clean[2] + " end")]  # a repeated row, a copy, a near copy
    bad = [(200, None), (201, ""), (202, "too short"), (203, "same words again " * 60)]
    return [(i, t, "en", "web", len(t or "")) for i, t in texts + copies + bad]


def _run(spark, rows, folder):
    spark.createDataFrame(rows, COLUMNS).repartition(2).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_clean_documents_stay_once(spark, rows, tmp_path):
    packed = _run(spark, rows, tmp_path)
    ids = sorted({100: 1, 101: 2, None: -1}.get(r.doc_id, r.doc_id) for r in packed)  # either of two copies may stay
    assert ids == [-1, -1, *range(40)]
    fill = {}
    for r in packed:
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in fill.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_empty_table(spark, tmp_path):
    assert _run(spark, [], tmp_path) == []
