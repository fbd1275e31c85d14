"""Numeric and categorical feature operators.

Stateless transforms are column expressions; fitted ones use MLlib stages or
one aggregation pass whose small result (a few numbers per slot) travels
back into the plan as literals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import (MaxAbsScaler, MinMaxScaler, Normalizer, PCA,
                                StandardScaler, VectorIndexer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelearn.operators.models import assembler


def as_vector(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Assemble numeric columns, in order, into one MLlib vector column."""
    return assembler(columns, output).transform(df)


def as_double_array(columns: Sequence[str]) -> Column:
    """Numeric columns, in order, as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def present(column: str, markers: Mapping[str, float]) -> Column:
    """The column's value, or null where it is null, NaN or the column's marker."""
    there = ~F.isnan(F.col(column))
    if column in markers:
        there = there & (F.col(column) != markers[column])
    return F.when(there, F.col(column))


def _filled(df: DataFrame, fills: Mapping[str, float | None], markers: Mapping[str, float]) -> DataFrame:
    return df.withColumns({c: F.coalesce(present(c, markers), F.lit(v).cast("double")) for c, v in fills.items()})


def mean_impute(df: DataFrame, columns: Sequence[str], markers: Mapping[str, float] | None = None) -> DataFrame:
    """Replace null, NaN and the ``markers`` of columns (a value that stands for
    a missing one) with the mean of the column's present values.

    The means come from one aggregation pass over the whole table. A column
    with no present value gets null in place of its missing values.
    """
    means = df.agg(*[F.avg(present(c, markers or {})).alias(c) for c in columns]).first()
    return _filled(df, {c: means[c] for c in columns}, markers or {})


def median_impute(df: DataFrame, columns: Sequence[str], markers: Mapping[str, float] | None = None,
                  relative_error: float = 0.0005) -> DataFrame:
    """Like ``mean_impute``, with the median: a present value whose rank is
    within ``relative_error`` times their number of the middle. With an even
    number and no error it is the lower middle value."""
    known = df.select([present(c, markers or {}).alias(c) for c in columns])
    medians = known.approxQuantile(list(columns), [0.5], relative_error)
    return _filled(df, {c: m[0] if m else None for c, m in zip(columns, medians)}, markers or {})


def _scaled(df: DataFrame, stage, input_col: str, output: str, keep: Sequence[str]) -> DataFrame:
    model = stage.fit(df) if hasattr(stage, "fit") else stage
    return model.transform(df).select(*keep, vector_to_array(output).alias(output))


def standard_scale(df: DataFrame, input_col: str, output: str, keep: Sequence[str]) -> DataFrame:
    """Divide each slot by its sample deviation, without centring (0 when constant)."""
    return _scaled(df, StandardScaler(inputCol=input_col, outputCol=output,
                                      withMean=False, withStd=True), input_col, output, keep)


def min_max_scale(df: DataFrame, input_col: str, output: str, keep: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per slot; a constant slot gives 0.5."""
    return _scaled(df, MinMaxScaler(inputCol=input_col, outputCol=output), input_col, output, keep)


def max_abs_scale(df: DataFrame, input_col: str, output: str, keep: Sequence[str]) -> DataFrame:
    """x / max|x| per slot, keeping zeros; an all-zero slot gives 0."""
    return _scaled(df, MaxAbsScaler(inputCol=input_col, outputCol=output), input_col, output, keep)


def normalize(df: DataFrame, input_col: str, output: str, p: float) -> DataFrame:
    """Divide each row by its p-norm (an all-zero row stays zero)."""
    return Normalizer(inputCol=input_col, outputCol=output, p=p).transform(df)


def pca_project(df: DataFrame, input_col: str, output: str, k: int, keep: Sequence[str]) -> DataFrame:
    """Project rows (uncentred) on the top-k eigenvectors of the covariance."""
    return _scaled(df, PCA(k=k, inputCol=input_col, outputCol=output), input_col, output, keep)


def bucketize(col: Column, splits: Sequence[float]) -> Column:
    """Bucket index for fixed splits: ``[lo, hi)`` buckets, the last closed.

    Null stays null; values outside the outer splits give null.
    """
    inner = list(splits[1:-1])
    lo, hi = splits[0], splits[-1]
    index = F.lit(0)
    for s in inner:
        index = index + F.when(col >= F.lit(float(s)), 1).otherwise(0)
    inside = (col >= F.lit(float(lo))) & (col <= F.lit(float(hi)))
    return F.when(col.isNotNull() & ~F.isnan(col) & inside, index.cast("double"))


def quantile_cuts(df: DataFrame, column: str, buckets: int, relative_error: float = 0.001) -> list[float]:
    """Approximate cut points at k/buckets quantiles; equal cuts merge.

    Uses Spark's Greenwald-Khanna sketch (``approxQuantile``), which merges
    per-partition summaries instead of sorting the column.
    """
    probs = [k / buckets for k in range(1, buckets)]
    cuts = df.approxQuantile(column, probs, relative_error)
    out: list[float] = []
    for c in cuts:
        if c is not None and not (isinstance(c, float) and math.isnan(c)) and (not out or c != out[-1]):
            out.append(float(c))
    return out


def bucket_by_cuts(col: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts at or below the value, as a double (left-closed buckets)."""
    index = F.lit(0)
    for c in cuts:
        index = index + F.when(col >= F.lit(float(c)), 1).otherwise(0)
    return F.when(col.isNotNull(), index.cast("double"))


def one_hot_drop_last(col: Column, width: int) -> Column:
    """One-hot of a category index as ``width`` doubles; value ``width`` (the
    dropped last category) and out-of-range values give all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(col.cast("int") == i, F.lit(1.0)).otherwise(F.lit(0.0))) \
        if width > 0 else F.array().cast("array<double>")


def category_slots(df: DataFrame, vector_col: str, max_categories: int):
    """MLlib's ``VectorIndexer`` category maps: slot -> {value: index}.

    Values are numbered with 0.0 first, then ascending. Only slots with at
    most ``max_categories`` distinct values appear.
    """
    model = VectorIndexer(inputCol=vector_col, outputCol=f"{vector_col}__indexed",
                          maxCategories=max_categories).fit(df)
    return model.categoryMaps


def distinct_value_slots(values: DataFrame, slot: str, value: str, max_categories: int) -> DataFrame:
    """Category index per (slot, value) for slots with few distinct values.

    ``values`` holds one row per distinct (slot, value). Slots are counted first,
    so a slot with many values is never gathered in one task. Numbering is 0.0
    first when present, then ascending, as ``VectorIndexer`` numbers categories.
    """
    few = values.groupBy(slot).agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") <= max_categories)
    order = Window.partitionBy(slot).orderBy((F.col(value) != 0.0).cast("int"), F.col(value))
    return (values.join(few.select(slot), slot, "left_semi")
            .withColumn("category_index", (F.row_number().over(order) - 1).cast("int")))


def array_to_ml_vector(col: str) -> Column:
    """A dense MLlib vector from an array column."""
    return array_to_vector(F.col(col))


def array_to_ml_vector_expr(columns: Sequence[str]) -> Column:
    """A dense MLlib vector of numeric columns, in order, without a UDF stage."""
    return array_to_vector(as_double_array(columns))


def require_vector_size(df: DataFrame, column: str, size: int, on_invalid: str = "skip") -> DataFrame:
    """Drop (``skip``) or reject (``error``) rows whose vector has another
    length, and record the size in the column's metadata (``VectorSizeHint``)."""
    from pyspark.ml.feature import VectorSizeHint
    return VectorSizeHint(inputCol=column, size=size, handleInvalid=on_invalid).transform(df)


def slice_vector(df: DataFrame, column: str, output: str, indices: Sequence[int] = (),
                 names: Sequence[str] = ()) -> DataFrame:
    """Pick vector slots in the order given (indices first, then names)."""
    from pyspark.ml.feature import VectorSlicer
    return VectorSlicer(inputCol=column, outputCol=output, indices=list(indices),
                        names=list(names)).transform(df)
