"""Reading the raw input tables and registering them in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Removed from both ends of text fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> int:
    """A number that changes when the files of a table do: their names, sizes
    and times of change. No column of the table is read."""
    files = read_table(spark, folder, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    each = F.xxhash64("file_path", "file_size", "file_modification_time") % (1 << 31)
    return files.agg(F.coalesce(F.sum(each), F.lit(0))).first()[0]


def register(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` a named session table usable from ``spark.sql``."""
    df.createOrReplaceTempView(name)
    return df


def all_of(conditions: list) -> "Column":
    """Conjunction of many predicates as a balanced tree, so wide tables do
    not build an expression chain deep enough to overflow the JVM stack."""
    if not conditions:
        return F.lit(True)
    while len(conditions) > 1:
        paired = [a & b for a, b in zip(conditions[0::2], conditions[1::2])]
        if len(conditions) % 2:
            paired.append(conditions[-1])
        conditions = paired
    return conditions[0]


def complete_condition(df: DataFrame, columns: Iterable[str] | None = None):
    """A predicate true when none of ``columns`` (default: all) is null or NaN."""
    cols = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    conds = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return all_of(conds)


# Above this many columns the null check is one array test instead of a
# conjunction: a conjunction of hundreds of terms compiles to code too large for
# whole-stage generation, while narrow conjunctions still reach the Parquet scan.
WIDE_COLUMNS = 64


def no_null_condition(df: DataFrame, columns: Iterable[str] | None = None):
    """A predicate true when none of ``columns`` (default: all) is null."""
    cols = list(columns) if columns is not None else df.columns
    if len(cols) > WIDE_COLUMNS:
        return ~F.array_contains(F.array(*[F.col(c).isNull() for c in cols]), True)
    return all_of([F.col(c).isNotNull() for c in cols])


def shape_row(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, n_rows, n_columns, n_complete`` in one pass.

    ``n_complete`` counts rows with no null in any column.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(no_null_condition(df)).alias("n_complete"),
    ).select(
        F.lit(name).alias("table_name"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.col("n_complete"),
    )
