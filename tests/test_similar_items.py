"""Similar movies when the work is spread over several blocks and slices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from framelearn.operators import similar_items


def test_a_generous_user_changes_nothing(spark):
    """Ratings made up for the test; every user but the last rates all five movies."""
    rows = [(u, m, float((u * m + u) % 5)) for u in range(30) for m in range(5)] + [(30, 9, 3.0)]
    plain = spark.createDataFrame(rows, "user int, item int, rating double")
    raised = plain.withColumn("rating", F.col("rating") + F.when(F.col("user") == 3, 2).otherwise(0))
    lists = [sorted(map(tuple, similar_items.similar_items(r, "user", "item", "rating", 3).collect())) for r in (plain, raised)]
    assert lists[0] == lists[1] and lists[0]
    assert all(9 not in (row[0], row[1]) for row in lists[0])  # a movie that stands out for nobody
    assert similar_items.similar_items(plain.limit(0), "user", "item", "rating", 3).count() == 0


def test_products_of_users_with_few_and_many_ratings(monkeypatch):
    """Ratings made up for the test; users take part with 0 to 6 ratings on each side."""
    monkeypatch.setattr(similar_items, "CHUNK_PAIRS", 10)
    monkeypatch.setattr(similar_items, "WIDE_PAIRS", 13)
    rng = np.random.default_rng(5)
    users = [[[{"place": int(p), "value": float(rng.normal())} for p in rng.permutation(7)[:rng.integers(7)]] for _ in range(2)] for _ in range(40)]
    kind = pa.list_(pa.struct([("place", pa.int32()), ("value", pa.float64())]))
    sums, together = np.zeros((7, 7)), np.zeros((7, 7), np.int32)
    similar_items._add(sums, together, pa.RecordBatch.from_arrays([pa.array(side, kind) for side in zip(*users)], ["one", "other"]))
    products, counts = np.zeros((7, 7)), np.zeros((7, 7), np.int32)
    for one, other in users:
        for a in one:
            for b in other:
                products[a["place"], b["place"]] += a["value"] * b["value"]
                counts[a["place"], b["place"]] += 1
    assert np.allclose(sums, products) and (together == counts).all()
