"""User functions applied on the executors to Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: StructType | str) -> DataFrame:
    """Apply a frame-to-frame function to each Arrow batch on the executors.

    The output schema is declared up front, so Spark plans the result
    without running the function. Batches are bounded by
    ``spark.sql.execution.arrow.maxRecordsPerBatch``; the function must not
    rely on seeing a whole partition.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)
