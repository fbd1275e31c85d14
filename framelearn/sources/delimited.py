"""Delimited text: declared-schema reads, tolerant typing and lossless round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelearn.sources.tables import WHITE_SPACE

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# A quoted empty field is read as this marker and then turned back into "",
# because the reader would otherwise fold it into null like an unquoted one.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False, sep: str = ",", null_value: str | None = None) -> DataFrame:
    """Headerless (by default) CSV with declared types and no inference pass.

    Cells that do not parse as their declared type become null while the
    rest of the row survives (``PERMISSIVE`` mode).
    """
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep)
              .option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
                      quote: str = '"', null_value: str | None = None,
                      multi_line: bool = False) -> DataFrame:
    """CSV with types inferred from the files (one extra pass over them)."""
    reader = (spark.read.option("header", header).option("inferSchema", True)
              .option("sep", sep).option("quote", quote).option("escape", quote)
              .option("multiLine", multi_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def tolerant_cast(col: Column, data_type: T.DataType) -> Column:
    """Cast that turns unparsable text into null instead of failing.

    Text is trimmed first. Integral targets accept only an optional sign and
    digits, so '1.5', '?' and '' become null rather than being truncated.
    """
    if isinstance(data_type, _INTEGRAL):
        text = F.trim(col.cast("string"), F.lit(WHITE_SPACE))
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType, T.DateType,
                              T.TimestampType, T.TimestampNTZType, T.BooleanType)):
        return F.trim(col.cast("string"), F.lit(WHITE_SPACE)).try_cast(data_type)
    return col.try_cast(data_type)


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give each column its declared type; columns already of that type pass
    through unchanged, others are converted with :func:`tolerant_cast`."""
    current = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        if current.get(field.name) == field.dataType:
            cols.append(src)
        else:
            cols.append(tolerant_cast(src, field.dataType).alias(field.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ",", quote: str = '"',
                    mode: str = "errorifexists") -> None:
    """Write a folder of delimited text files with a header, losslessly.

    Quotes inside values are doubled, white space is kept (Spark trims it on
    write by default), nulls are written as nothing and empty strings as a
    quoted empty field, so the two stay distinct.
    """
    (df.write.mode(mode)
       .option("header", True).option("sep", sep).option("quote", quote)
       .option("escape", quote).option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", quote + quote).option("nullValue", "")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .csv(path))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """Read a folder written by :func:`write_delimited`, inferring types.

    Values may span lines. Integer columns are widened to bigint so that an
    id column's type does not depend on the magnitudes present in the data.
    """
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("sep", sep).option("quote", quote).option("escape", quote)
              .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("nullValue", "")
              .option("emptyValue", _EMPTY_MARK).option("preferDate", False)
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    # CSV inference types zone-less timestamps as timestamp_ntz only under the
    # session's TIMESTAMP_NTZ default. Inference runs eagerly inside csv(), so
    # the setting is switched for that call only.
    previous = spark.conf.get("spark.sql.timestampType", None)
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        df = reader.csv(path)
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.timestampType")
        else:
            spark.conf.set("spark.sql.timestampType", previous)
    def restore(f: T.StructField) -> Column:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType)):
            return col.cast("bigint").alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col).alias(f.name)
        return col
    return df.select(*[restore(f) for f in df.schema.fields])
