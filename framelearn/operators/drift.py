"""Comparing the values that a column had before with those it has now."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelearn.session import ensure_checkpoint_dir


def distribution_distance(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, n_before, n_now, distance`` from rows ``keys, value, is_now``.

    ``distance`` is the largest difference, over all values v, between the shares
    of earlier and of current values that are at most v; null if either are missing.

    Values are counted first, then laid out in order over all tasks. Each task adds
    up its own stretch and gets the totals of the stretches before it, so a key with
    any number of distinct values is spread over the cluster.
    """
    ensure_checkpoint_dir(values.sparkSession)
    sides = ("before", "now")
    counts = values.groupBy(*keys, "value").agg(
        F.count_if(~F.col("is_now")).alias("before"), F.count_if("is_now").alias("now"))
    # Stretches follow from a sample of the rows, so they are fixed by a checkpoint.
    laid_out = counts.repartitionByRange(*keys, "value").withColumn("stretch", F.spark_partition_id()).checkpoint()
    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (laid_out.groupBy(*keys, "stretch").agg(*[F.sum(s).alias(s) for s in sides])
                 .select(*keys, "stretch", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_offset") for s in sides],
                         *[F.sum(s).over(of_key).alias(f"n_{s}") for s in sides]))
    so_far = Window.partitionBy(*keys, "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = laid_out.select(*keys, "stretch", *[F.sum(s).over(so_far).alias(s) for s in sides]).join(stretches, [*keys, "stretch"])
    before, now = [F.try_divide(F.col(s) + F.col(f"{s}_offset"), F.col(f"n_{s}")) for s in sides]
    return running.groupBy(*keys).agg(F.first("n_before").alias("n_before"), F.first("n_now").alias("n_now"),
                                      F.max(F.abs(before - now)).alias("distance"))
