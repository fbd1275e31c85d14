"""MLlib learners with the settings the jobs use, plus small helpers around them."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def assembler(columns: Sequence[str], output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    """Concatenate scalar and vector columns in order into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def logistic(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8,
             family: str = "auto", **kw) -> LogisticRegression:
    """Elastic-net logistic regression (threshold 0.5)."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
                              family=family, **kw)


def linear_svm(max_iter: int = 100, reg: float = 0.0, **kw) -> LinearSVC:
    """Binary hinge-loss classifier."""
    return LinearSVC(maxIter=max_iter, regParam=reg, **kw)


def random_forest(num_trees: int = 20, max_depth: int = 5, seed: int = 1234, **kw):
    """Random-forest classifier with Gini impurity."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, impurity="gini",
                                  seed=seed, **kw)


def mlp(layers: Sequence[int], seed: int = 1234, **kw) -> MultilayerPerceptronClassifier:
    """Sigmoid hidden layers and a softmax output layer."""
    return MultilayerPerceptronClassifier(layers=list(layers), seed=seed, **kw)


def gbt_regressor(max_iter: int = 20, max_depth: int = 5, seed: int = 1234, **kw) -> GBTRegressor:
    """Gradient-boosted regression trees, squared loss, step 0.1."""
    return GBTRegressor(maxIter=max_iter, maxDepth=max_depth, lossType="squared",
                        stepSize=0.1, seed=seed, **kw)


def kmeans(k: int = 4, seed: int = 1, max_iter: int = 20, **kw) -> KMeans:
    """Euclidean k-means."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="euclidean", **kw)


def bisecting_kmeans(k: int = 2, seed: int = 1, max_iter: int = 100, **kw) -> BisectingKMeans:
    """Top-down divisive k-means."""
    return BisectingKMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="euclidean", **kw)


def probability_of(index: int, column: str = "probability") -> Column:
    """The probability of class ``index`` from a probability vector column."""
    return vector_to_array(F.col(column))[index]


SAVES = "saved_at bigint, name string"


def save_version(spark: SparkSession, stage, folder: str) -> str:
    """Save a model or pipeline in a new folder below ``folder`` and return it.

    Earlier saves stay as they are. A save is recorded once it is complete, so
    ``newest_version`` never finds half a model.
    """
    name = uuid.uuid4().hex
    stage.write().save(f"{folder}/{name}")
    spark.createDataFrame([(time.time_ns(), name)], SAVES).coalesce(1).write.mode("append").parquet(f"{folder}/saves")
    return f"{folder}/{name}"


def newest_version(spark: SparkSession, folder: str) -> str:
    """The folder of the last model or pipeline saved below ``folder``."""
    saves = spark.read.schema(SAVES).parquet(f"{folder}/saves")
    return f"{folder}/{saves.agg(F.max_by('name', 'saved_at')).first()[0]}"


def find_stage(model, kind: type) -> Transformer:
    """The first stage of the given kind, searching pipelines and the best
    model of tuners recursively, so callers never depend on stage positions."""
    if isinstance(model, kind):
        return model
    if isinstance(model, (CrossValidatorModel, TrainValidationSplitModel)):
        return find_stage(model.bestModel, kind)
    if isinstance(model, (PipelineModel, Pipeline)):
        stages = model.stages if isinstance(model, PipelineModel) else model.getStages()
        for stage in stages:
            try:
                return find_stage(stage, kind)
            except LookupError:
                pass
    raise LookupError(f"no stage of kind {kind.__name__}")
