"""Repeatable sampling, random splits and exact stratified splits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelearn.functions.hashing import uniform

# Hash ranges per stratum for the exact split: a class of n rows is ranked in
# windows of about n / DEFAULT_BUCKETS rows, and the offsets table stays small.
DEFAULT_BUCKETS = 1 << 16


def _normalise(weights: Sequence[float]) -> list[float]:
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights}")
    total = float(sum(weights))
    return [w / total for w in weights]


def _cumulative(weights: Sequence[float]) -> list[float]:
    out, acc = [], 0.0
    for w in _normalise(weights):
        acc += w
        out.append(acc)
    out[-1] = 1.0
    return out


def _default_names(n: int) -> list[str]:
    return ["train", "test"] if n == 2 else [f"part{i}" for i in range(n)]


def sample_rows(df: DataFrame, fraction: float, seed: int,
                key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement; each row is kept with ``fraction``.

    The decision depends on the seed and the row (``key`` columns, default the
    whole row), never on partitioning.
    """
    u = uniform(seed, key or df.columns, salt="sample")
    return df.where(u < F.lit(float(fraction)))


def assign_random_part(df: DataFrame, weights: Sequence[float], seed: int,
                       key: Sequence[str] | None = None,
                       names: Sequence[str] | None = None,
                       part_col: str = "part") -> DataFrame:
    """Adds ``part_col`` naming the part each row falls in.

    Weights are normalised, so 7:3 equals 0.7:0.3. Parts are disjoint and
    exhaustive; sizes are approximate, as with ``randomSplit``.
    """
    names = list(names or _default_names(len(weights)))
    cuts = _cumulative(weights)
    u = uniform(seed, key or df.columns, salt="split")
    expr: Column | None = None
    for name, cut in zip(names[:-1], cuts[:-1]):
        expr = (F.when(u < F.lit(cut), F.lit(name)) if expr is None
                else expr.when(u < F.lit(cut), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part_col, expr)


def random_split(df: DataFrame, weights: Sequence[float], seed: int,
                 key: Sequence[str] | None = None) -> list[DataFrame]:
    """Like ``randomSplit`` but repeatable under any partitioning."""
    names = _default_names(len(weights))
    tagged = assign_random_part(df, weights, seed, key, names, "__part")
    return [tagged.where(F.col("__part") == n).drop("__part") for n in names]


def assign_stratified_part(df: DataFrame, weights: Sequence[float], target: str,
                           seed: int, key: Sequence[str] | None = None,
                           names: Sequence[str] | None = None,
                           part_col: str = "part",
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact N-way split applied within each value of ``target``.

    Within a stratum of n rows, rows are ranked by a seeded hash of the row
    and the first ``floor(n * cumulative_weight + 0.5)`` ranks go to the
    first parts. A null target is its own stratum.

    The rank is computed without a window over a whole stratum (a binary label
    would put all rows on two tasks): the hash is cut into ``buckets`` ranges,
    rows are counted per (stratum, range), that small table becomes running
    offsets, and ``row_number`` runs within each (stratum, range).
    """
    names = list(names or _default_names(len(weights)))
    cuts = _cumulative(weights)
    order_cols = list(key or df.columns)
    work = (df
            .withColumn("__u", uniform(seed, order_cols, salt="stratify"))
            .withColumn("__b", F.floor(F.col("__u") * buckets).cast("int")))
    counts = work.groupBy(F.col(target).alias("__s"), "__b").agg(F.count(F.lit(1)).alias("__c"))
    per_stratum = Window.partitionBy("__s")
    offsets = (counts
               .withColumn("__n", F.sum("__c").over(per_stratum))
               .withColumn("__off", F.sum("__c").over(
                   per_stratum.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)))
               .fillna(0, subset=["__off"])
               .drop("__c"))
    joined = work.join(offsets, work[target].eqNullSafe(offsets["__s"]) &
                       (work["__b"] == offsets["__b"]), "inner").drop(offsets["__b"])
    within = Window.partitionBy("__s", "__b").orderBy("__u", *order_cols)
    ranked = joined.withColumn("__r", F.col("__off") + F.row_number().over(within))
    expr: Column | None = None
    for name, cut in zip(names[:-1], cuts[:-1]):
        limit = F.floor(F.col("__n") * F.lit(cut) + F.lit(0.5))
        expr = (F.when(F.col("__r") <= limit, F.lit(name)) if expr is None
                else expr.when(F.col("__r") <= limit, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return ranked.withColumn(part_col, expr).select(*df.columns, part_col)


def stratified_split(df: DataFrame, weights: Sequence[float], target: str, seed: int,
                     key: Sequence[str] | None = None) -> list[DataFrame]:
    """Exact stratified split as a list of frames, one per weight."""
    names = _default_names(len(weights))
    tagged = assign_stratified_part(df, weights, target, seed, key, names, "__part")
    return [tagged.where(F.col("__part") == n).drop("__part") for n in names]


def expected_stratum_sizes(n: int, weights: Sequence[float]) -> list[int]:
    """Part sizes the stratified split gives a stratum of ``n`` rows."""
    cuts = [math.floor(n * c + 0.5) for c in _cumulative(weights)]
    sizes, prev = [], 0
    for c in cuts:
        sizes.append(c - prev)
        prev = c
    return sizes
