"""Feature influence, drift and history of the hourly rentals."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from framelearn.operators.drift import distribution_distance


@pytest.fixture(scope="module")
def planted(spark):
    """Rows made up for the test: the label is the first slot, the second is noise
    and the third never changes."""
    rows = spark.range(2000).select((F.col("id") % 10).cast("double").alias("strong"), F.rand(3).alias("noise"), F.lit(4.0).alias("still"))
    vectors = VectorAssembler(inputCols=rows.columns, outputCol="features").transform(rows).select("features", F.col("strong").alias("label"))
    return vectors.persist()


def test_distance_over_many_tasks(spark):
    """Values made up for the test, spread over all tasks, against a plain computation."""
    rows = [("a", float(i * i % 97), i % 3 == 0) for i in range(500)] + [("low", float(i), i >= 50) for i in range(100)] + [("old", 1.0, False)]
    df = spark.createDataFrame(rows, "name string, value double, is_now boolean")
    found = {r["name"]: r for r in distribution_distance(df, ["name"]).collect()}

    def share(name, now, v):
        side = [x for n, x, is_now in rows if n == name and is_now == now]
        return sum(x <= v for x in side) / len(side)

    expected = max(abs(share("a", True, v) - share("a", False, v)) for v in range(97))
    assert found["a"].distance == pytest.approx(expected)
    assert (found["a"].n_before, found["a"].n_now) == (333, 167)
    assert found["low"].distance == 1 and found["old"].distance is None
