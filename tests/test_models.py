"""Model jobs: laws each result must satisfy, recomputed independently."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from framelearn.operators import metrics
from framelearn.plans import cards, tumour


def test_binary_rates_fixture(spark):
    # (label, prediction) counts (0,0)=5, (0,1)=1, (1,0)=2, (1,1)=2 with 0 positive.
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 2
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = metrics.binary_rates(metrics.confusion_counts(df, positive=0.0)).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (5, 2, 2, 1)
    assert math.isclose(r["accuracy"], 0.7)
    assert math.isclose(r["precision"], 5 / 7) and math.isclose(r["recall"], 5 / 6)
    assert math.isclose(r["f1"], 10 / 13)
    assert math.isclose(r["prevalence"], 0.6) and math.isclose(r["predicted_positive_rate"], 0.7)
    assert math.isclose(r["rate_harmonic_mean"], 42 / 65)


def test_logistic_metrics_laws(spark, sf01):
    m = {r["metric"]: r["value"] for r in tumour.tumour_logistic_classification(spark, sf01).collect()}
    n = tumour.load_complete(spark, sf01).count()
    total = m["tp"] + m["fp"] + m["tn"] + m["fn"]
    assert 0.25 * n < total < 0.35 * n
    assert math.isclose(m["accuracy"], (m["tp"] + m["tn"]) / total)
    assert 0.0 <= m["area_under_roc"] <= 1.0 and 0.0 <= m["area_under_pr"] <= 1.0
    assert m["accuracy"] > 0.9


def test_saved_pipeline_scores_identically(spark, sf001):
    result = tumour.run_model_train_save(spark, sf001)
    first = sorted(tuple(r) for r in result.table.collect())
    reloaded = PipelineModel.load(result.reports["model_dir"])
    complete = tumour.load_complete(spark, sf001)
    test = tumour.split_parts(complete).where(F.col("part") == "test").drop("part")
    again = tumour._score_columns(reloaded.transform(test), ["scn", "class", "label"])
    assert first == sorted(tuple(r) for r in again.collect())
    scored = tumour.batch_score(result.reports["model_dir"], complete.drop("class"))
    assert scored.count() == complete.count()


def test_tuned_report_reproduces_probabilities(spark, sf001):
    settings = {"max_iter": [5, 10], "reg_param": [0.1], "elastic_net": [0.8]}
    tuned = tumour.run_cv_tuning(spark, sf001, settings=settings)
    table = tuned.table.collect()
    assert len(table) == 2 and sum(r["is_best"] for r in table) == 1
    report = {r["item"]: r["value"] for r in tumour.tuned_model_report(tuned.reports["model_dir"], spark).collect()}
    best = [r for r in table if r["is_best"]][0]
    assert report["max_iter"] == best["max_iter"]
    model = PipelineModel.load(tuned.reports["model_dir"])
    complete = tumour.load_complete(spark, sf001).limit(50)
    for row in model.transform(complete).select(*tumour.MEASUREMENTS, vector_to_array("probability")[1]).collect():
        z = report["intercept"] + sum(report[f"coefficient:{c}"] * row[c] for c in tumour.MEASUREMENTS)
        assert math.isclose(1 / (1 + math.exp(-z)), row[-1], rel_tol=1e-9)


def test_kmeans_nearest_centre(spark, sf01):
    result = cards.run_kmeans_segmentation(spark, sf01)
    centres = np.array([r["centre"] for r in result.reports["centres"].orderBy("segment").collect()])
    vecs = cards.load_vectors(spark, sf01).select("cust_id", vector_to_array("features").alias("x"))
    seg = {r["cust_id"]: r["segment"] for r in result.table.collect()}
    for r in vecs.collect():
        d = ((centres - np.array(r["x"])) ** 2).sum(axis=1)
        assert d[seg[r["cust_id"]]] <= d.min() * (1 + 1e-9)
    assert len(set(seg.values())) <= 4


def test_bisecting_sse(spark, sf01):
    result = cards.run_bisecting_segmentation(spark, sf01)
    centres = np.array([r["centre"] for r in result.reports["centres"].orderBy("segment").collect()])
    vecs = {r["cust_id"]: np.array(r["x"]) for r in cards.load_vectors(spark, sf01)
            .select("cust_id", vector_to_array("features").alias("x")).collect()}
    sse = sum(((vecs[r["cust_id"]] - centres[r["segment"]]) ** 2).sum() for r in result.table.collect())
    assert math.isclose(result.reports["within_segment_sse"].first()[0], sse, rel_tol=1e-9)


def test_pca_matches_numpy(spark, sf01):
    pcs = {r["cust_id"]: r["pc"] for r in cards.card_pca(spark, sf01).collect()}
    rows = cards.load_vectors(spark, sf01).select("cust_id", vector_to_array("features").alias("x")).collect()
    x = np.array([r["x"] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    want = x @ top
    got = np.array([pcs[r["cust_id"]] for r in rows])
    for i in range(3):
        sign = 1.0 if np.dot(got[:, i], want[:, i]) >= 0 else -1.0
        assert np.allclose(sign * got[:, i], want[:, i], rtol=1e-6, atol=1e-6 * np.abs(want[:, i]).max())
