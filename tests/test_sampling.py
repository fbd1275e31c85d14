"""Splits and samples: exact stratum sizes, disjoint and exhaustive parts,
and the same assignment under any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from framelearn.operators import sampling
from framelearn.plans import tumour


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stratified_sizes_and_exhaustive(spark, sf01):
    complete = tumour.load_complete(spark, sf01)
    parts = tumour.split_parts(complete).cache()
    counts = {(r["class"], r["part"]): r["n"]
              for r in parts.groupBy("class", "part").agg(F.count(F.lit(1)).alias("n")).collect()}
    for cls, n in complete.groupBy("class").count().collect():
        train, test = sampling.expected_stratum_sizes(n, [0.7, 0.3])
        assert counts[(cls, "train")] == train == int(0.7 * n + 0.5)
        assert counts[(cls, "test")] == test
    assert _rows(parts.drop("part")) == _rows(complete)


def test_stratified_independent_of_partitioning(spark, sf01):
    complete = tumour.load_complete(spark, sf01)
    a = _rows(tumour.split_parts(complete.repartition(1)))
    b = _rows(tumour.split_parts(complete.repartition(7, "ct")))
    assert a == b


def test_stratified_null_stratum_and_weights_normalised(spark):
    # Made-up rows: a null class forms its own stratum.
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(100)], "k int, c int")
    a = _rows(sampling.assign_stratified_part(df, [7, 3], "c", 1))
    b = _rows(sampling.assign_stratified_part(df, [0.7, 0.3], "c", 1))
    assert a == b
    by = {}
    for _, c, part in a:
        by.setdefault(c, []).append(part)
    assert by[None].count("train") == int(0.7 * 20 + 0.5)


def test_random_split_disjoint_repeatable(spark, sf01):
    complete = tumour.load_complete(spark, sf01)
    train, test = sampling.random_split(complete, [0.7, 0.3], 1234)
    assert train.count() + test.count() == complete.count()
    again = sampling.random_split(complete.repartition(5), [0.7, 0.3], 1234)[0]
    assert _rows(train) == _rows(again)
    assert 0.6 < train.count() / complete.count() < 0.8


def test_sample_fraction(spark, sf01):
    complete = tumour.load_complete(spark, sf01)
    n = complete.count()
    s = sampling.sample_rows(complete, 0.2, 1234)
    assert 0.15 * n < s.count() < 0.25 * n
    assert _rows(s) == _rows(sampling.sample_rows(complete.repartition(3), 0.2, 1234))
