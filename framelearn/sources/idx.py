"""Gzipped IDX image and label files, decoded on the executors.

An image file, unzipped, is four big-endian int32 (magic 2051, count, rows,
columns) followed by one unsigned byte per pixel, row-major. A label file is
two big-endian int32 (magic 2049, count) followed by one unsigned byte per
label. Files arrive as a binary-file listing (``path, content``), for example
from ``spark.read.format("binaryFile")``.

Gzip cannot be split, so a file is the unit of parallelism: files are spread
over tasks, each task streams its file's decompressed bytes and emits rows in
bounded batches, so no task holds a whole decoded file.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_SUFFIX = "-images-idx3-ubyte.gz"
LABEL_SUFFIX = "-labels-idx1-ubyte.gz"
IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
BATCH_ROWS = 4096
BATCH_PIXELS = 1 << 22
READ_CHUNK = 1 << 20

IMAGE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()), T.StructField("n_cols", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])
LABEL_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("dataset", T.StringType()), T.StructField("declared_count", T.IntegerType()),
    T.StructField("usable", T.BooleanType()), T.StructField("reason", T.StringType()),
])


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.gz") -> DataFrame:
    """A binary-file listing of a folder: ``path, modificationTime, length, content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).load(path)


def kind_of(path: Column) -> Column:
    return (F.when(path.endswith(IMAGE_SUFFIX), F.lit("images"))
            .when(path.endswith(LABEL_SUFFIX), F.lit("labels")))


def dataset_of(path: Column) -> Column:
    return (F.when(path.endswith(IMAGE_SUFFIX), F.expr(f"left(path, length(path) - {len(IMAGE_SUFFIX)})"))
            .when(path.endswith(LABEL_SUFFIX), F.expr(f"left(path, length(path) - {len(LABEL_SUFFIX)})"))
            .otherwise(path))


# ---------------------------------------------------------------- per-file checks

def _header(content: bytes, kind: str):
    """(magic, count, dims, stream) or an error text; stream is positioned after the header."""
    n_ints = 4 if kind == "images" else 2
    try:
        stream = gzip.GzipFile(fileobj=io.BytesIO(content))
        head = stream.read(4 * n_ints)
    except (OSError, EOFError, zlib.error) as exc:
        return f"header unreadable: {exc}"
    if len(head) < 4 * n_ints:
        return "header unreadable: file too short"
    values = struct.unpack(">" + "i" * n_ints, head)
    return values[0], values[1], values[2:], stream


def _body_length(stream, limit: int) -> int | str:
    """Bytes available after the header, read in chunks up to ``limit``."""
    total = 0
    try:
        while total < limit:
            chunk = stream.read(min(READ_CHUNK, limit - total))
            if not chunk:
                break
            total += len(chunk)
    except (OSError, EOFError, zlib.error) as exc:
        return f"corrupt compressed data: {exc}"
    return total


def check_file(content: bytes, kind: str) -> tuple[int | None, bool, str | None]:
    """``(declared_count, usable, reason)`` for one file's content."""
    parsed = _header(content, kind)
    if isinstance(parsed, str):
        return None, False, parsed
    magic, count, dims, stream = parsed
    expected = IMAGE_MAGIC if kind == "images" else LABEL_MAGIC
    if magic != expected:
        return count, False, f"magic {magic}, expected {expected}"
    if count < 0 or any(d < 0 for d in dims):
        return count, False, "negative count or dimension"
    need = count * int(np.prod(dims)) if dims else count
    have = _body_length(stream, need)
    if isinstance(have, str):
        return count, False, have
    if have < need:
        return count, False, f"truncated: {have} of {need} data bytes"
    return count, True, None


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            if path.endswith(IMAGE_SUFFIX):
                kind, dataset = "images", path[: -len(IMAGE_SUFFIX)]
            elif path.endswith(LABEL_SUFFIX):
                kind, dataset = "labels", path[: -len(LABEL_SUFFIX)]
            else:
                rows.append((path, None, path, None, False, "not an IDX image or label file name"))
                continue
            count, usable, reason = check_file(bytes(content), kind)
            rows.append((path, kind, dataset, count, usable, reason))
        yield pd.DataFrame(rows, columns=[f.name for f in AUDIT_SCHEMA.fields])


def _spread(files: DataFrame, key: str = "path") -> DataFrame:
    """One file per task where possible: files are decoded independently."""
    n = files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return files.repartition(int(n), key)


def audit(files: DataFrame) -> DataFrame:
    """Per file: kind, dataset, declared count, whether it decodes, and why not."""
    return _spread(files.select("path", "content")).mapInPandas(_audit_batches, AUDIT_SCHEMA)


def pairing(audited: DataFrame) -> DataFrame:
    """Adds ``pairable``: usable, and its dataset has usable images and labels
    with equal declared counts."""
    per_dataset = (audited.where(F.col("usable"))
                   .groupBy("dataset")
                   .agg(F.max(F.when(F.col("kind") == "images", F.col("declared_count"))).alias("__ni"),
                        F.max(F.when(F.col("kind") == "labels", F.col("declared_count"))).alias("__nl"),
                        F.count_if(F.col("kind") == "images").alias("__ci"),
                        F.count_if(F.col("kind") == "labels").alias("__cl")))
    ok = per_dataset.where((F.col("__ci") == 1) & (F.col("__cl") == 1) & (F.col("__ni") == F.col("__nl"))) \
                    .select("dataset", F.lit(True).alias("__ok"))
    return (audited.join(ok, "dataset", "left")
            .withColumn("pairable", F.col("usable") & F.coalesce(F.col("__ok"), F.lit(False)))
            .drop("__ok"))


# ---------------------------------------------------------------- decoding

def _images(content: bytes) -> Iterator[tuple[int, np.ndarray, int, int]]:
    """(first ordinal, pixels, rows, columns) of the images of a valid file, as
    many at a time as fit into ``BATCH_PIXELS``; at least one."""
    count, usable, _ = check_file(content, "images")
    if not usable:
        return
    _, _, (n_rows, n_cols), stream = _header(content, "images")
    size = n_rows * n_cols
    step = max(1, min(BATCH_ROWS, BATCH_PIXELS // max(1, size)))
    for start in range(0, count, step):
        n = min(step, count - start)
        raw = np.frombuffer(stream.read(n * size), dtype=np.uint8).astype(np.int32)
        yield start, raw.reshape(n, size), n_rows, n_cols


def _decode_images(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for start, pixels, n_rows, n_cols in _images(bytes(content)):
                yield pd.DataFrame({
                    "dataset": path[: -len(IMAGE_SUFFIX)],
                    "ordinal": np.arange(start, start + len(pixels), dtype=np.int32),
                    "n_rows": np.int32(n_rows), "n_cols": np.int32(n_cols), "pixels": list(pixels)})


def _decode_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for dataset, images, labels in zip(pdf["dataset"], pdf["images"], pdf["labels"]):
            labels = bytes(labels)
            if not check_file(labels, "labels")[1]:
                continue
            stream = _header(labels, "labels")[3]
            for start, pixels, _, _ in _images(bytes(images)):
                yield pd.DataFrame({
                    "dataset": dataset, "ordinal": np.arange(start, start + len(pixels), dtype=np.int32),
                    "label": np.frombuffer(stream.read(len(pixels)), dtype=np.uint8).astype(np.int32),
                    "pixels": list(pixels)})


def _decode_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content)
            count, usable, _ = check_file(content, "labels")
            if not usable:
                continue
            _, _, _, stream = _header(content, "labels")
            dataset = path[: -len(LABEL_SUFFIX)]
            for start in range(0, count, BATCH_ROWS * 16):
                n = min(BATCH_ROWS * 16, count - start)
                raw = np.frombuffer(stream.read(n), dtype=np.uint8).astype(np.int32)
                yield pd.DataFrame({"dataset": dataset,
                                    "ordinal": np.arange(start, start + n, dtype=np.int32),
                                    "label": raw})


def decode_images(files: DataFrame) -> DataFrame:
    """One row per image of every valid image file; malformed files give none."""
    chosen = files.where(F.col("path").endswith(IMAGE_SUFFIX)).select("path", "content")
    return _spread(chosen).mapInPandas(_decode_images, IMAGE_SCHEMA)


def decode_labels(files: DataFrame) -> DataFrame:
    """One row per label of every valid label file; malformed files give none."""
    chosen = files.where(F.col("path").endswith(LABEL_SUFFIX)).select("path", "content")
    return _spread(chosen).mapInPandas(_decode_labels, LABEL_SCHEMA)


def decode_pairs(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset, ordinal, label, pixels`` of every image of the given pairable
    ``datasets``. Compressed files are brought together, not their images."""
    def contents(suffix: str, name: str) -> DataFrame:
        return (files.where(F.col("path").endswith(suffix))
                .select(dataset_of(F.col("path")).alias("dataset"), F.col("content").alias(name)))

    images = _spread(contents(IMAGE_SUFFIX, "images").join(datasets, "dataset", "left_semi"), "dataset")
    return (images.join(contents(LABEL_SUFFIX, "labels"), "dataset")
            .mapInPandas(_decode_pairs, "dataset string, ordinal int, label int, pixels array<int>"))


def scaled_pixels(pixels: Column, divisor: float = 255.0) -> Column:
    """Pixels as doubles in [0, 1], row-major order kept."""
    return F.transform(pixels, lambda p: p.cast("double") / F.lit(divisor))


def label_indicator(label: Column, size: int = 10) -> Column:
    """Fixed-width one-hot; a label outside [0, size) gives all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(label == i, F.lit(1.0)).otherwise(F.lit(0.0)))
