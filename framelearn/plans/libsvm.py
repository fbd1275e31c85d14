"""LIBSVM lines: parsing, dense conversion, slot slicing and categorical slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelearn.operators.features import distinct_value_slots
from framelearn.sources import libsvm
from framelearn.sources.tables import read_table

TABLE = "libsvm_lines"
MAX_CATEGORIES = 10


def parsed(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = libsvm.parse_lines(read_table(spark, input_dir, TABLE), "line", keep=["line_id"])
    return libsvm.with_vector_size(rows).select("line_id", "label", "size", "indices", "values")


def libsvm_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label and sparse vector (0-based slots) per kept line."""
    return parsed(spark, input_dir)


def libsvm_dense_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense arrays of the parsed vectors with their non-zero counts."""
    return libsvm.with_dense(parsed(spark, input_dir)).select(
        "line_id", "dense", libsvm.nonzero_count().alias("nnz"))


def libsvm_slot_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slots 0 and 2, in that order, as a two-slot vector."""
    return parsed(spark, input_dir).select("line_id", libsvm.slot_values([0, 2]).alias("sliced"))


def categorical_slots(vectors: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values, and value indices.

    An absent slot counts as 0.0. Explicit (slot, value) pairs are reduced to
    distinct pairs with map-side partial aggregation; a slot holds 0.0 when
    fewer rows store a non-zero value there than there are rows. Values are
    numbered 0.0 first, then ascending, as ``VectorIndexer`` numbers them.
    """
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).first()
    n_rows, size = stats["n"], stats["size"] or 0
    spark = vectors.sparkSession
    pairs = (vectors.select(F.inline(F.arrays_zip(F.col("indices").alias("slot"),
                                                  F.col("values").alias("value"))))
             .where(F.col("value") != 0.0))
    per_value = pairs.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("rows"))
    nonzero_rows = per_value.groupBy("slot").agg(F.sum("rows").alias("nz"))
    slots = spark.range(size).select(F.col("id").cast("int").alias("slot"))
    zeros = (slots.join(nonzero_rows, "slot", "left")
             .where(F.coalesce(F.col("nz"), F.lit(0)) < F.lit(n_rows))
             .select("slot", F.lit(0.0).alias("value")))
    values = per_value.select("slot", "value").unionByName(zeros)
    return (distinct_value_slots(values, "slot", "value", max_categories)
            .select(F.col("slot").cast("int").alias("slot"), "value", "category_index"))


def libsvm_categorical_slots(spark: SparkSession, input_dir: str) -> DataFrame:
    return categorical_slots(parsed(spark, input_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table registered under its own name.

_PARSED_ROWS = """
WITH k AS (SELECT line_id, list_filter(string_split(trim(line), ' '), lambda x: x <> '') AS p
           FROM libsvm_lines WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#')),
q AS (SELECT line_id, TRY_CAST(p[1] AS DOUBLE) AS label,
             list_transform(p[2:], lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER) - 1) AS indices,
             list_transform(p[2:], lambda e: TRY_CAST(split_part(e, ':', 2) AS DOUBLE)) AS vals FROM k)
SELECT line_id, label, CAST((SELECT coalesce(max(list_max(indices)) + 1, 0) FROM q) AS INTEGER) AS size,
       indices, vals FROM q
"""

LIBSVM_PARSED = f'SELECT line_id, label, size, indices, vals AS "values" FROM ({_PARSED_ROWS})'

LIBSVM_DENSE = f"""
SELECT line_id,
       list_transform(range(size), lambda i: coalesce(vals[list_position(indices, CAST(i AS INTEGER))], 0.0)) AS dense,
       CAST(len(list_filter(vals, lambda v: v <> 0.0)) AS INTEGER) AS nnz
FROM ({_PARSED_ROWS})
"""

LIBSVM_SLOT_SLICE = f"""
SELECT line_id, [coalesce(vals[list_position(indices, 0)], 0.0),
                 coalesce(vals[list_position(indices, 2)], 0.0)] AS sliced
FROM ({_PARSED_ROWS})
"""

LIBSVM_CATEGORICAL_SLOTS = f"""
WITH q AS ({_PARSED_ROWS}),
n AS (SELECT count(*) AS n, max(size) AS size FROM q),
e AS (SELECT unnest(indices) AS slot, unnest(vals) AS value FROM q),
nz AS (SELECT slot, value, count(*) AS c FROM e WHERE value <> 0.0 GROUP BY slot, value),
t AS (SELECT slot, sum(c) AS nz FROM nz GROUP BY slot),
z AS (SELECT s.slot AS slot, 0.0 AS value
      FROM range((SELECT size FROM n)) AS s(slot) LEFT JOIN t ON s.slot = t.slot
      WHERE coalesce(t.nz, 0) < (SELECT n FROM n)),
v AS (SELECT CAST(slot AS BIGINT) AS slot, CAST(value AS DOUBLE) AS value FROM nz
      UNION ALL SELECT CAST(slot AS BIGINT), CAST(value AS DOUBLE) FROM z),
k AS (SELECT slot, count(*) AS k FROM v GROUP BY slot)
SELECT CAST(v.slot AS INTEGER) AS slot, v.value AS value,
       CAST(row_number() OVER (PARTITION BY v.slot ORDER BY CAST(v.value <> 0.0 AS INTEGER), v.value) - 1
            AS INTEGER) AS category_index
FROM v JOIN k ON v.slot = k.slot WHERE k.k <= {MAX_CATEGORIES}
"""
