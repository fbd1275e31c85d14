"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelearn.llm.tables import stored

TASK_LINKS = 1 << 20


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every node of a task's links to the smallest node they lead to."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(n) for n in list(parent)], pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, integers); the root
    is the smallest node that can be reached.

    Tasks first shrink up to ``TASK_LINKS`` links each to stars. While there are
    several tasks, nodes shared by their stars are joined by linking neighbours
    to the smallest one around them, until every component is a star. The number
    of such steps grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    tasks = max(1, -(-links.count() // TASK_LINKS))
    edges, state = stored(links.coalesce(tasks).mapInArrow(_stars, "a bigint, b bigint"), "links"), None
    while tasks > 1:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = stored(both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(large.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(below.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
