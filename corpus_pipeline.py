"""From raw documents to training sequences, in four stages.

Documents that fail the quality rules go, one of each group of near copies
stays, secrets are blanked out, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelearn.llm import jobs, near_duplicates, packing, quality_rules, secrets
from framelearn.llm.tables import lookup, stored
from framelearn.sources.tables import read_table


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with each row's own place: ids may be
    missing or repeat, places don't."""
    return docs.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` at the places ``rows``."""
    return _numbered(docs).join(lookup(stored(rows, "kept")), ROW, "left_semi").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _only(docs, quality_rules.judge(_numbered(docs), key=ROW).where("kept").select(ROW))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first in the files, of each group of near copies: those
    that share four fifths of their 5-word shingles."""
    return _only(docs, near_duplicates.group(_numbered(docs), key=ROW).where(f"{ROW} = component_id").select(ROW))


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = secrets.scan(docs, all_spans="_spans", base="_base")
    clean = secrets.redact(F.col("text"), F.col("_spans"))
    return found.select(*[clean.alias(c) if c == "text" else F.length(clean).cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", safe_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each to what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
