"""LIBSVM text: ``label index:value ...`` lines to labels and sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelearn.sources.tables import WHITE_SPACE


def read_libsvm_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files through Spark's own reader: ``label double, features vector``."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def parse_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse text lines into ``label``, 0-based ``indices`` and ``values``.

    A line is trimmed; empty lines and lines starting with ``#`` give no row.
    The rest splits at spaces into a label and ``index:value`` pairs with
    1-based indices. Everything is SQL expressions, one pass, no shuffle.
    """
    keep = keep or []
    text = F.trim(F.col(line), F.lit(WHITE_SPACE))
    kept = lines.where(text.isNotNull() & (text != "") & ~text.startswith("#"))
    parts = F.filter(F.split(text, " "), lambda t: t != "")
    staged = kept.select(*keep, parts.alias("__parts"))
    pairs = F.transform(F.slice(F.col("__parts"), 2, F.greatest(F.size("__parts") - 1, F.lit(0))),
                        lambda p: F.split(p, ":"))
    return staged.select(
        *keep,
        F.col("__parts")[0].try_cast("double").alias("label"),
        F.transform(pairs, lambda kv: (kv[0].try_cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda kv: F.try_element_at(kv, F.lit(2)).try_cast("double")).alias("values"),
    )


def with_vector_size(parsed: DataFrame) -> DataFrame:
    """Adds ``size``: the largest 1-based index over all rows (the vector length).

    The size is a one-number aggregate computed before the rows are emitted,
    like the feature count Spark's reader derives when none is given.
    """
    size = parsed.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = 0 if size is None else int(size) + 1
    return parsed.withColumn("size", F.lit(size).cast("int"))


def with_dense(df: DataFrame, output: str = "dense", size: str = "size",
               indices: str = "indices", values: str = "values") -> DataFrame:
    """Adds a dense ``array<double>`` of length ``size`` built from sparse parts.

    Linear in the vector length: indices are ascending, so each stored value
    is preceded by the zeros of the gap since the previous stored slot, and
    zeros after the last stored slot pad the array to ``size``.
    """
    idx, val = F.col(indices), F.col(values)
    n = F.size(idx)

    def piece(i, j):
        previous_end = F.when(j == 0, F.lit(0)).otherwise(F.element_at(idx, j) + 1)
        return F.concat(F.array_repeat(F.lit(0.0), i - previous_end),
                        F.array(F.element_at(val, j + 1)))

    last_end = F.when(n == 0, F.lit(0)).otherwise(F.element_at(idx, n) + 1)
    dense = F.concat(F.flatten(F.transform(idx, piece)),
                     F.array_repeat(F.lit(0.0), F.greatest(F.col(size) - last_end, F.lit(0))))
    return df.withColumn(output, dense)


def slot_values(slots: list[int], indices: str = "indices", values: str = "values"):
    """Values of the given slots, in the order given, 0.0 where absent."""
    def value_at(slot: int):
        pos = F.array_position(F.col(indices), F.lit(slot))
        return F.when(pos > 0, F.element_at(F.col(values), pos.cast("int"))).otherwise(F.lit(0.0))
    return F.array(*[value_at(s) for s in slots])


def nonzero_count(values: str = "values"):
    return F.size(F.filter(F.col(values), lambda v: v != 0.0)).cast("int")
