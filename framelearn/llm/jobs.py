"""Corpus jobs: each applies one operation to its table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelearn.llm import (
    encoding,
    near_duplicates,
    packing,
    page_text,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    token_alignment,
    token_counts,
    url_filter,
    vector_search,
    whitening,
)
from framelearn.sources.tables import read_table

SHARDS = 16
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
PASSAGE_WORDS = 13

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a weighted hash tree of 16 shards,
    and its shard after one more is added."""
    placed = sharding.place(read_table(spark, folder, "documents"), SHARDS)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'key' AS law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed by place."""
    found = secrets.scan(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k.name) for k in secrets.KINDS],
                        F.sha2(secrets.listed("base_spans"), 256).alias("base_sha256"),
                        secrets.listed("secret_spans").alias("spans"))


def tokenizer() -> str:
    return encoding.read_tokenizer(TOKENIZER)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encoding.encode(docs, tokenizer()).select("doc_id", "ids")
    return encoding.decode(coded, tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.attribute(token_counts.line_sections(docs), tokenizer())
    return counted.select("doc_id", F.posexplode(F.arrays_zip("sections", "n_tokens"))).select(
        "doc_id", F.col("pos").alias("line_no"), "col.sections.start", "col.sections.end", "col.n_tokens")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer(), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates.group(read_table(spark, folder, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    first, second = ALIGNED_TOKENIZERS
    return token_alignment.align(read_table(spark, folder, "documents"), encoding.read_tokenizer(first), token_alignment.read_model(second))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without the passages of 13 words that an
    earlier document holds."""
    return repeated_passages.remove(read_table(spark, folder, "documents"), PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four widest whitened components of every vector. ``deviation`` is null
    where it exceeds 64 bits."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
