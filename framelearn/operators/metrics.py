"""Evaluation of scored frames: confusion counts, rates, curve areas, errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import (BinaryClassificationEvaluator, ClusteringEvaluator,
                                   MulticlassClassificationEvaluator, RegressionEvaluator)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     positive: float = 0.0) -> DataFrame:
    """The four cells of a binary confusion matrix in one aggregation pass."""
    y, p, pos = F.col(label), F.col(prediction), F.lit(float(positive))
    return df.agg(
        F.count_if((y == pos) & (p == pos)).alias("tp"),
        F.count_if((y != pos) & (p == pos)).alias("fp"),
        F.count_if((y != pos) & (p != pos)).alias("tn"),
        F.count_if((y == pos) & (p != pos)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _harmonic(a: Column, b: Column) -> Column:
    return F.try_divide(F.lit(2.0) * a * b, a + b)


def binary_rates(counts: DataFrame) -> DataFrame:
    """Standard accuracy, precision, recall and F1, plus three legacy rates.

    The legacy rates are what older reports printed under the names
    precision, recall and F1: the share of rows whose label is positive
    (``prevalence``), the share predicted positive
    (``predicted_positive_rate``) and their harmonic mean. Zero
    denominators give null.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    prevalence = _ratio(tp + fn, total)
    predicted = _ratio(tp + fp, total)
    return counts.select(
        "tp", "fp", "tn", "fn",
        _ratio(tp + tn, total).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _harmonic(precision, recall).alias("f1"),
        prevalence.alias("prevalence"),
        predicted.alias("predicted_positive_rate"),
        _harmonic(prevalence, predicted).alias("rate_harmonic_mean"),
    )


def area_under_curve(df: DataFrame, score: str, label: str = "label",
                     metric: str = "areaUnderROC") -> float:
    """Exact ROC or PR area (label 1 positive); tied scores count half."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName=metric, numBins=0)
    return float(ev.evaluate(df))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                           metricName="accuracy")
    return float(ev.evaluate(df))


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float:
    ev = RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse")
    return float(ev.evaluate(df))


def silhouette(df: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean silhouette on squared Euclidean distance (a singleton scores 0)."""
    ev = ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                             metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(df))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def within_cluster_sse(df: DataFrame, centres: Sequence[Sequence[float]],
                       features: str = "features", cluster: str = "prediction") -> DataFrame:
    """Sum over rows of the squared distance to their own centre.

    The k centres travel inside the plan as one literal array (k is small and
    known), so this is a single map-side aggregation with no join.
    """
    centre_lit = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    own = F.element_at(centre_lit, F.col(cluster).cast("int") + 1)
    return df.agg(F.sum(squared_distance(F.col(features), own)).alias("within_cluster_sse"))
