"""Continuous ingestion of per-movie rating files landing in a folder.

Structured Streaming's file source lists the landing folder and records every
path it has read in its checkpoint, so a file is read once even if it lands
again. Each new file arrives whole in one row and is parsed inside that row
(headers counted in the row, lines exploded), so the query is a stateless
map with no shuffle. Ratings and rejected lines go to two Parquet file sinks;
the file sink commits each micro-batch to its metadata log, so after a stop,
a failure or a restart every file's rows appear in the tables exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelearn.sources.ratings import (RATINGS_COLUMNS, REJECTED_COLUMNS, classify_file_texts,
                                        split_verdicts)


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", path).rstrip("/")


def relative_path(col: str, root: str):
    """A file URI relative to the landing folder, as the file was named there."""
    pattern = "^.*?" + re.escape(_strip_scheme(root)) + "/"
    return F.regexp_replace(F.col(col), pattern, "")


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file_path, value``: each newly landed file, whole."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True)
              # Remember every path ever read, so a file landing again is not re-read.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_dir)
    return stream.select(relative_path("_metadata.file_path", landing_dir).alias("file_path"), "value")


def start_ingest(spark: SparkSession, landing_dir: str, output_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start (or resume from ``checkpoint_dir``) the two ingestion queries:
    parsed ratings into ``output_dir`` and rejected lines into
    ``quarantine_dir``.

    With ``available_now`` the queries process every file present and then
    stop; otherwise they poll every ``processing_time``.
    """
    queries = []
    for name, frame, path in _outputs(spark, landing_dir, output_dir, quarantine_dir,
                                      max_files_per_trigger):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                  .queryName(f"rating_ingest_{name}_{abs(hash(path)) % 10_000_000}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def ingest_folder(spark: SparkSession, landing_dir: str, output_dir: str) -> None:
    """Add every new file below ``landing_dir`` to the tables ``ratings`` and
    ``rejected`` in ``output_dir``, which also keeps the progress."""
    for query in start_ingest(spark, landing_dir, f"{output_dir}/ratings", f"{output_dir}/rejected", f"{output_dir}/progress"):
        query.awaitTermination()


def _outputs(spark, landing_dir, output_dir, quarantine_dir, max_files_per_trigger):
    ratings, rejected = split_verdicts(
        classify_file_texts(landed_files(spark, landing_dir, max_files_per_trigger)))
    return [("ratings", ratings, output_dir), ("rejected", rejected, quarantine_dir)]


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ratings table kept current by the ingestion query (committed batches only)."""
    return spark.read.parquet(output_dir).select(*RATINGS_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select(*REJECTED_COLUMNS)
