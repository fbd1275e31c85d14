"""Trained jobs on small settings: each result against laws recomputed here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array

from framelearn.operators import models, sampling
from framelearn.plans import cards, incidents, tumour


def test_svm_accuracy(spark, sf001):
    row = tumour.tumour_svm_classification(spark, sf001).first()
    n = tumour.load_complete(spark, sf001).count()
    assert 0.15 * n < row["n_test"] < 0.45 * n
    assert math.isclose(row["accuracy"], row["n_correct"] / row["n_test"]) and row["accuracy"] > 0.85


def test_forest_counts(spark, sf001):
    rows = tumour.tumour_forest_classification(spark, sf001).collect()
    parts = sampling.assign_random_part(tumour.load_complete(spark, sf001), [0.7, 0.3], tumour.SEED)
    n = sum(r["n"] for r in rows)
    assert n == parts.where("part = 'test'").count()
    assert sum(r["n"] for r in rows if r["class"] == r["predicted_class"]) > 0.85 * n


def test_saving_twice_keeps_both(spark, sf001, tmp_path):
    folders = {"model_dir": f"{tmp_path}/model", "pipeline_dir": f"{tmp_path}/definition"}
    first, second = (tumour.run_model_train_save(spark, sf001, **folders).reports for _ in range(2))
    assert first["model_dir"] != second["model_dir"] == models.newest_version(spark, folders["model_dir"])
    scored = tumour.run_batch_scoring(spark, sf001, model_dir=folders["model_dir"])
    assert scored.reports["model_dir"] == second["model_dir"] and scored.table.count() > 0


def test_out_of_fold_scores(spark, sf001):
    result = tumour.run_out_of_fold_scores(spark, sf001)
    rows = result.table.collect()
    complete = tumour.load_complete(spark, sf001)
    names = complete.columns
    assert sorted(tuple(r[c] for c in names) for r in rows) == sorted(map(tuple, complete.collect()))
    folds = {}
    for r in rows:
        assert folds.setdefault(r["scn"], r["fold"]) == r["fold"]
        assert r["prediction"] == float(r["probability_1"] > 0.5)
    definition = Pipeline.load(result.reports["pipeline_dir"])
    others = spark.createDataFrame([tuple(r[c] for c in names) for r in rows if r["fold"] != 0], complete.schema)
    again = {tuple(r[:-1]): r[-1] for r in definition.fit(others).transform(complete).select(
        *tumour.MEASUREMENTS, models.probability_of(1)).collect()}
    for r in rows:
        if r["fold"] == 0:
            assert math.isclose(r["probability_1"], again[tuple(r[c] for c in tumour.MEASUREMENTS)], rel_tol=1e-6)


def test_choose_k(spark, sf001):
    result = cards.run_choose_k(spark, sf001, ks=[3, 4], folds=2)
    rows = result.table.collect()
    best = max(rows, key=lambda r: r["mean_silhouette"])
    assert [r["k"] for r in rows if r["is_best"]] == [best["k"]] == [result.reports["best_k"]]
    assert result.reports["centres"].count() == best["k"]


def test_scaled_segments_are_nearest(spark, sf001):
    result = cards.run_scaled_segmentation(spark, sf001)
    vectors = cards.load_vectors(spark, sf001).select("cust_id", vector_to_array("features").alias("x")).collect()
    x = np.array([r["x"] for r in vectors])
    deviation = x.std(axis=0, ddof=1)
    scaled = np.divide(x, deviation, out=np.zeros_like(x), where=deviation > 0)
    centres = np.array([r["centre"] for r in result.reports["centres"].orderBy("segment").collect()])
    distance = ((scaled[:, None] - centres) ** 2).sum(axis=2)
    segment = {r["cust_id"]: r["segment"] for r in result.table.collect()}
    for r, d in zip(vectors, distance):
        assert d[segment[r["cust_id"]]] <= d.min() * (1 + 1e-9)


def test_synonyms_are_nearest(spark, sf001):
    rows = incidents.incident_word_synonyms(spark, sf001, n_words=5).collect()
    vectors = {r["word"]: np.array(r["vector"]) for r in incidents.incident_word_vectors(spark, sf001).collect()}
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    assert len(rows) == 10
    for r in rows:
        others = sorted((float(unit[r["word"]] @ v) for w, v in unit.items() if w != r["word"]), reverse=True)
        assert r["synonym"] != r["word"]
        assert math.isclose(r["similarity"], others[r["rank"] - 1], abs_tol=1e-5)


def test_text_classes(spark, sf001):
    result = incidents.run_text_classification(spark, sf001)
    rows = result.table.collect()
    sizes = {r["part"]: r["n"] for r in result.reports["part_counts"].collect()}
    assert sum(r["n"] for r in rows) == sizes["test"]
    assert {r["predicted"] for r in rows} <= set(result.reports["labels"])
    assert len(set(result.reports["labels"])) == len(result.reports["labels"])
    top = [r["probability_0"] for r in result.reports["top_label_0"].collect()]
    assert top == sorted(top, reverse=True) and len(top) == 10
