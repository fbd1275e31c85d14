"""Groups of every size are judged, and none by a rule of its own."""

from __future__ import annotations

import random

from framelearn.llm import quality_rules

SCHEMA = "doc_id bigint, text string, lang string, source string"


def _text(seed, letters):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=letters + rng.randint(-1, 1))) for _ in range(80))


def test_distances_change_smoothly_as_a_source_grows(spark):
    wide = [(1000 + i, _text(i, 4), "en", "web") for i in range(300)]
    own = [(i, _text(5000 + i, 5), "en", "news") for i in range(102)]
    found = [{r.doc_id: r.distance for r in quality_rules.judge(spark.createDataFrame(wide + own[:size], SCHEMA)).collect()}
             for size in (99, 100, 101)]
    for before, after in zip(found, found[1:]):
        assert all(abs(after[i] - before[i]) < 0.1 for i in range(99))


def test_small_sources_are_judged_like_their_language(spark):
    rows = [*[(i, _text(i, 4), "en", "web") for i in range(900)],
            *[(1000 + i, _text(i, 11), "fi", "web") for i in range(300)],
            *[(2000 + i, _text(3000 + i, 11), "fi", source) for i, source in enumerate(("rare", None, "rare", "other"))],
            (3000, _text(1, 11), "en", "rare")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] for i in kept if i < 3000) and not kept[3000]


def test_no_rows_and_no_good_rows(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = quality_rules.judge(spark.createDataFrame([(None, None, None, None), (1, "short", "en", None)], SCHEMA)).collect()
    assert len(rows) == 2 and not any(r.kept for r in rows)
