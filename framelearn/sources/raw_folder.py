"""Import of a folder of raw files into typed tables.

Each source has a sub-folder of its name: comma-separated text, LIBSVM lines, or
gzipped IDX files. A source becomes one Parquet table with declared types; lines
and files that give no row are listed with the reason.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelearn.sources import idx, libsvm
from framelearn.sources.delimited import apply_schema
from framelearn.sources.tables import WHITE_SPACE

# Columns of the comma-separated sources. Tumour files have no header, and their
# cells may hold text such as "?" in place of a number.
CSV_SOURCES = {
    "tumour_samples": "scn bigint, ct int, ucs int, ucs2 int, ma int, secz int, bn int, bc int, nn int, mit int, class int",
    "hourly_rentals": "instant bigint, station_id int, dteday date, season int, yr int, mnth int, hr int, holiday int, weekday int, "
                      "workingday int, weathersit int, temp double, atemp double, hum double, windspeed double, casual int, registered int, cnt int",
    "card_customers": "cust_id string, balance double, balance_frequency double, purchases double, oneoff_purchases double, "
                      "installments_purchases double, cash_advance double, purchases_frequency double, oneoff_purchases_frequency double, "
                      "purchases_installments_frequency double, cash_advance_frequency double, cash_advance_trx int, purchases_trx int, "
                      "credit_limit double, payments double, minimum_payments double, prc_full_payment double, tenure int",
    "incident_reports": "incident_id bigint, reported_at timestamp_ntz, category string, descript string, day_of_week string, "
                        "district string, resolution string, address string, x double, y double",
    "digit_rows": "label int, " + ", ".join(f"pixel{i} int" for i in range(784)),
}
HEADERLESS = {"tumour_samples"}
# A quoted empty cell is read as this mark, since the reader takes it for null otherwise.
EMPTY = "\u0000empty\u0000"
REJECTED = "source string, file string, line string, reason string"


def read_csv_source(spark: SparkSession, folder: str, columns: str, header: bool) -> DataFrame:
    """Files written with doubled quotes, in which an unquoted empty cell is null
    and a quoted one an empty text. Text may hold line breaks."""
    schema = T.StructType.fromDDL(columns)
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
    read = schema if header else T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = (spark.read.schema(read).option("header", header).option("escape", '"').option("multiLine", has_text)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", EMPTY)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(folder))
    texts = {f.name for f in read if isinstance(f.dataType, T.StringType)}
    whole = rows.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in rows.columns])
    return apply_schema(whole, schema)


def import_libsvm(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Labels and sparse vectors, and the lines that hold none."""
    lines = spark.read.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))
    text = F.trim("line", F.lit(WHITE_SPACE))
    rejected = lines.where((text == "") | text.startswith("#")).select(
        "file", "line", F.when(text == "", "blank line").otherwise("comment").alias("reason"))
    rows = libsvm.with_vector_size(libsvm.parse_lines(lines, "line"))
    return rows.select("label", "size", "indices", "values"), rejected


def import_idx(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Images and labels by their file's path below ``folder``, and the files that give none."""
    root = re.escape(re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", folder).rstrip("/"))
    files = idx.read_binary_files(spark, folder).select(F.regexp_replace("path", f"^.*?{root}/", "").alias("path"), "content")
    audited = idx.audit(files)

    def rejected(kind: str) -> DataFrame:
        return audited.where((F.col("kind") == kind) & ~F.col("usable")).select(
            F.col("path").alias("file"), F.lit(None).cast("string").alias("line"), "reason")

    return {"idx_images": (idx.decode_images(files), rejected("images")), "idx_labels": (idx.decode_labels(files), rejected("labels"))}


def _report(table: DataFrame, source: str, rejected: int) -> DataFrame:
    # Halves of halves: one sum over hundreds of columns nests too deeply.
    def filled(columns: list[str]) -> Column:
        half = len(columns) // 2
        return filled(columns[:half]) + filled(columns[half:]) if half else F.col(columns[0]).isNotNull().cast("long")

    return table.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(filled(table.columns)), F.lit(0)).alias("n_values")).select(
        F.lit(source).alias("source"), "n_rows", "n_values", F.lit(rejected).cast("long").alias("n_rejected"))


def import_folder(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Write every source below ``raw_dir`` as ``output_dir/<source>.parquet`` and the
    rejected lines and files as ``output_dir/rejected.parquet``.

    Returns one row per source: ``source, n_rows, n_values, n_rejected``. The
    tables must not exist yet.
    """
    nothing = spark.createDataFrame([], REJECTED).drop("source")
    sources = {name: (read_csv_source(spark, f"{raw_dir}/{name}", columns, name not in HEADERLESS), nothing) for name, columns in CSV_SOURCES.items()}
    sources |= {"libsvm_lines": import_libsvm(spark, f"{raw_dir}/libsvm_lines"), **import_idx(spark, f"{raw_dir}/idx_files")}
    for name, (table, _) in sources.items():
        table.write.parquet(f"{output_dir}/{name}.parquet")
    reduce(DataFrame.unionByName, [rejected.withColumn("source", F.lit(name)) for name, (_, rejected) in sources.items()]).write.parquet(
        f"{output_dir}/rejected.parquet")
    counts = {r["source"]: r["count"] for r in spark.read.parquet(f"{output_dir}/rejected.parquet").groupBy("source").count().collect()}
    return reduce(DataFrame.unionByName, [
        _report(spark.read.parquet(f"{output_dir}/{name}.parquet"), name, counts.get(name, 0)) for name in sources])
