"""Feature operators on small literal frames with hand-derived results."""

from __future__ import annotations

import statistics

import pytest
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from framelearn.operators import features as feat

ROWS = [[3.0, -6.0, 0.0], [-5.0, 2.0, 8.0], [7.0, 0.0, -4.0], [3.0, 1.0, 5.0]]


def _vectors(spark, rows=ROWS):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, x array<double>")
    return df.select("id", feat.array_to_ml_vector("x").alias("features"))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == pytest.approx(y, rel=1e-9, abs=1e-12)


def test_normalize_l1_and_linf(spark):
    v = _vectors(spark)
    l1 = [r[0] for r in feat.normalize(v, "features", "n", 1.0).orderBy("id")
          .select(vector_to_array("n")).collect()]
    linf = [r[0] for r in feat.normalize(v, "features", "n", float("inf")).orderBy("id")
            .select(vector_to_array("n")).collect()]
    for got, row in zip(l1, ROWS):
        _close(got, [x / sum(map(abs, row)) for x in row])
    for got, row in zip(linf, ROWS):
        _close(got, [x / max(map(abs, row)) for x in row])


def test_scalers(spark):
    v = _vectors(spark)
    std = [r["s"] for r in feat.standard_scale(v, "features", "s", ["id"]).orderBy("id").collect()]
    slots = list(zip(*ROWS))
    for got, row in zip(std, ROWS):
        _close(got, [x / statistics.stdev(slot) for x, slot in zip(row, slots)])
    mm = [r["s"] for r in feat.min_max_scale(v, "features", "s", ["id"]).orderBy("id").collect()]
    for got, row in zip(mm, ROWS):
        _close(got, [(x - min(slot)) / (max(slot) - min(slot)) for x, slot in zip(row, slots)])
    ma = [r["s"] for r in feat.max_abs_scale(v, "features", "s", ["id"]).orderBy("id").collect()]
    for got, row in zip(ma, ROWS):
        _close(got, [x / max(map(abs, slot)) for x, slot in zip(row, slots)])


def test_constant_slots(spark):
    v = _vectors(spark, [[3.0, 0.0], [3.0, 0.0]])
    assert [r["s"] for r in feat.min_max_scale(v, "features", "s", ["id"]).collect()] == [[0.5, 0.5]] * 2
    assert [r["s"] for r in feat.standard_scale(v, "features", "s", ["id"]).collect()] == [[0.0, 0.0]] * 2
    assert [r["s"] for r in feat.max_abs_scale(v, "features", "s", ["id"]).collect()] == [[1.0, 0.0]] * 2


def test_polynomial_order(spark):
    pairs = [[5.0, -2.0], [0.5, 4.0]]
    v = _vectors(spark, pairs)
    out = PolynomialExpansion(degree=3, inputCol="features", outputCol="p").transform(v)
    got = [r[0] for r in out.orderBy("id").select(vector_to_array("p")).collect()]
    assert got == [[x, x**2, x**3, y, x * y, x**2 * y, y**2, x * y**2, y**3] for x, y in pairs]


def test_fixed_buckets(spark):
    df = spark.createDataFrame([(x,) for x in [-3.0, 10.0, 19.5, 20.0, None]], "x double")
    got = [r[0] for r in df.select(feat.bucketize(F.col("x"), [float("-inf"), 10, 20, float("inf")])).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, None]


def test_quantile_cuts(spark):
    df = spark.createDataFrame([(float(x),) for x in [6, 1, 8, 3, 2, 7, 5, 4]], "x double")
    cuts = feat.quantile_cuts(df, "x", 4, 0.0)
    assert cuts == [2.0, 4.0, 6.0]
    got = {r[0]: r[1] for r in df.select("x", feat.bucket_by_cuts(F.col("x"), cuts)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3, 8: 3}


def test_impute(spark):
    nan = float("nan")
    df = spark.createDataFrame([(12.0, -1.0, None), (None, 4.0, None), (nan, 6.0, None), (20.0, 9.0, None),
                                (13.0, 7.0, nan)], "a double, b double, c double")
    out = feat.mean_impute(df, ["a", "b", "c"], markers={"b": -1.0}).collect()
    assert [r["a"] for r in out] == [12.0, 15.0, 15.0, 20.0, 13.0]
    assert [r["b"] for r in out] == [6.5, 4.0, 6.0, 9.0, 7.0]
    assert [r["c"] for r in out] == [None] * 5
    out = feat.median_impute(df, ["a", "b", "c"], markers={"b": -1.0}).collect()
    assert [r["a"] for r in out] == [12.0, 13.0, 13.0, 20.0, 13.0]
    assert [r["b"] for r in out] == [6.0, 4.0, 6.0, 9.0, 7.0]
    assert [r["c"] for r in out] == [None] * 5


def test_one_hot_drop_last(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,)], "v int")
    got = [r[0] for r in df.select(feat.one_hot_drop_last(F.col("v"), 2)).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_vector_size_and_slice(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([7.0, 8.0, 9.0]),), (Vectors.dense([7.0, 8.0]),),
                                (Vectors.sparse(3, [1], [4.0]),)], ["v"])
    kept = feat.require_vector_size(df, "v", 3)
    assert kept.count() == 2
    sliced = feat.slice_vector(kept, "v", "s", indices=[2, 0])
    assert [list(r["s"]) for r in sliced.collect()] == [[9.0, 7.0], [0.0, 0.0]]
