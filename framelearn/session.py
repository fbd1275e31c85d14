"""Session helpers: where jobs keep models, checkpoints and side outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor and the driver must see this folder, so jobs write saved
    models, checkpoints and quarantine tables below it. The setting belongs to
    the cluster; this function only reads it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "models and checkpoints"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the shared folder for one job's outputs.

    With ``fresh=True`` a new unique sub-folder is returned, so repeated runs
    never collide and nothing has to be deleted.
    """
    base = "/".join([shared_dir(spark), "framelearn", *parts])
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/framelearn/checkpoints")
