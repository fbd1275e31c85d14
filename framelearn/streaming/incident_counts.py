"""Daily incident counts kept current while reports land in a folder.

A streaming query keeps every distinct offence once, however often or late it
arrives, and appends it to a Parquet table. The file sink and the checkpoint make
that exact across restarts. Counts are read from this table, so they are always
those of the last finished batch. The query remembers all offences; with many of
them, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelearn.session import job_dir


def start_offences(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                   processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start or resume collecting distinct offences from the Parquet files in
    ``landing_dir`` into ``output_dir``."""
    schema = spark.read.option("recursiveFileLookup", True).parquet(landing_dir).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    offences = reader.parquet(landing_dir).dropDuplicates().select(
        F.to_date("reported_at").alias("day"), "category", "incident_id")
    writer = (offences.writeStream.format("parquet").outputMode("append").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``day, category, n_offences, n_reports`` of all offences collected so far."""
    return spark.read.parquet(output_dir).groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("n_offences"), F.count_distinct("incident_id").alias("n_reports"))


def count_folder(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Add every new file in ``landing_dir`` to the table ``offences`` in
    ``output_dir``, which also keeps the progress, and return the current counts."""
    start_offences(spark, landing_dir, f"{output_dir}/offences", f"{output_dir}/progress").awaitTermination()
    return daily_counts(spark, f"{output_dir}/offences")


def incident_stream_daily_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Offences and reports per day and category, from the incident table read as a stream."""
    return count_folder(spark, f"{input_dir.rstrip('/')}/incident_reports.parquet", job_dir(spark, "incident_counts", fresh=True))


INCIDENT_DAILY_COUNTS = """
SELECT CAST(reported_at AS DATE) AS day, category, count(*) AS n_offences, count(DISTINCT incident_id) AS n_reports
FROM (SELECT DISTINCT * FROM incident_reports) GROUP BY ALL
"""
