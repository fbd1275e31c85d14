"""Continuous scoring of tumour readings that land in a folder as CSV files.

Two stateless queries read the same files: one scores complete readings with a
saved pipeline, the other sets incomplete ones aside. Each keeps its progress in
a checkpoint folder and writes through a Parquet file sink, so after a stop or a
failure every reading is in exactly one of the two tables, once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from framelearn.operators import models
from framelearn.plans.tumour import MEASUREMENTS, SCHEMA
from framelearn.sources.delimited import apply_schema
from framelearn.sources.tables import complete_condition

MALIGNANT = "4"
READING = T.StructType([f for f in SCHEMA if f.name != "class"])


def landed_readings(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed readings from the headerless files below ``landing_dir``;
    cells that don't parse are null. A path that lands again isn't read again."""
    text = T.StructType([T.StructField(name, T.StringType()) for name in READING.names])
    reader = (spark.readStream.schema(text).option("header", False).option("recursiveFileLookup", True)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return apply_schema(reader.csv(landing_dir), READING)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Complete ``readings`` with the probability of a malignant class and the
    class it speaks for."""
    labels = models.find_stage(model, StringIndexerModel).labels
    malignant = models.probability_of(labels.index(MALIGNANT)) if MALIGNANT in labels else F.lit(0.0)
    return (model.transform(readings.where(complete_condition(readings)))
            .select("scn", *MEASUREMENTS, malignant.alias("probability_1"))
            .withColumn("prediction", F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0)))


def start_scoring(spark: SparkSession, landing_dir: str, model_dir: str, output_dir: str, quarantine_dir: str,
                  checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start or resume scoring into ``output_dir`` and ``quarantine_dir``.

    ``model_dir`` is the folder of one saved pipeline. With ``available_now`` the
    queries end once every file present is done; otherwise they look for new
    files every ``processing_time``.
    """
    readings = landed_readings(spark, landing_dir, max_files_per_trigger)
    tables = {"scored": (score(PipelineModel.load(model_dir), readings), output_dir),
              "quarantine": (readings.where(~complete_condition(readings)), quarantine_dir)}
    queries = []
    for name, (table, path) in tables.items():
        writer = (table.writeStream.format("parquet").outputMode("append").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def score_folder(spark: SparkSession, landing_dir: str, output_dir: str, model_dir: str) -> None:
    """Score every new file below ``landing_dir`` with the newest model saved in
    ``model_dir``; ``output_dir`` gets the tables ``scored`` and ``quarantine`` and
    the progress, from which the next call goes on."""
    for query in start_scoring(spark, landing_dir, models.newest_version(spark, model_dir), f"{output_dir}/scored",
                               f"{output_dir}/quarantine", f"{output_dir}/progress"):
        query.awaitTermination()
