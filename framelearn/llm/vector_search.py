"""Exact search for the vectors with the highest inner products.

Queries and candidates are packed into blocks of bounded size. Every query block
meets every candidate block in one matrix product, which keeps only the best few
per query, and these short lists are merged up a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelearn.llm.tables import stored

QUERY_ROWS = 1024
SHARD_ROWS = 4096
FAN_IN = 16  # lists merged at once

LIST = "array<struct<loss:bigint,vec_id:bigint>>"  # loss: the score with its sign turned, so that sorting puts the best first


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Components in whole steps of 1 / ``steps``, rounded down; null for vectors
    that are null or hold a null, infinite or undefined component."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (``vec_id, vector``) as ``size, ids, data``: blocks of vectors of one size."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, vectors = part.column(0).to_numpy(), part.column(1)
                sizes = vectors.value_lengths().to_numpy()
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    data = vectors.take(pa.array(own)).flatten().to_numpy().astype("<i8")
                    yield pa.RecordBatch.from_pydict({"size": [int(size)], "ids": [ids[own].astype("<i8").tobytes()], "data": [data.tobytes()]})

    return vectors.mapInArrow(pack, "size bigint, ids binary, data binary")


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[dict]]:
    """For each query, its ``k`` best rows other than itself, ties to smaller ids."""
    ids, first = np.unique(ids, return_index=True)
    rows = rows[first]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    exact = np.float64 if largest < 2.0 ** 53 else np.int64  # floats are exact up to there, and far faster
    scores = (queries.astype(exact) @ rows.astype(exact).T).astype(np.int64)
    own = query_ids[:, None] == ids[None, :]
    scores[own] = np.iinfo(np.int64).min
    enough = min(k, len(ids))
    limit = np.partition(scores, len(ids) - enough, axis=1)[:, len(ids) - enough]
    of, place = np.nonzero((scores >= limit[:, None]) & ~own)
    order = np.lexsort((ids[place], -scores[of, place], of))
    of, place = of[order], place[order]
    starts = np.searchsorted(of, np.arange(len(query_ids) + 1))
    return [[{"loss": -int(scores[q, p]), "vec_id": int(ids[p])} for p in place[a:min(b, a + k)]]
            for q, (a, b) in enumerate(zip(starts[:-1], starts[1:]))]


def search(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of every query's ``k`` best other vectors.

    Vectors count in whole steps (``whole_steps``); unsound ones and rows without
    a key take no part. Vectors of different sizes are not compared. Rows that
    repeat a key and vector count once. A query without candidates has no rows.
    """
    steps = vectors.select(F.col(key).cast("long").alias("vec_id"), whole_steps(F.col(vector)).alias("vector"), is_query.alias("query")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL")
    shards = stored(_blocks(steps.select("vec_id", "vector"), SHARD_ROWS).withColumn("shard", F.monotonically_increasing_id()), "shards")
    queries = _blocks(steps.where("query").select("vec_id", "vector"), QUERY_ROWS)
    n_shards = max(1, shards.count())
    dealt = max(1, min(n_shards, 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    # Each of the ``dealt`` parts of the shards is met by a copy of the queries.
    tiles = (queries.select("size", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), F.explode(F.sequence(F.lit(0), F.lit(dealt - 1))).alias("part"))
             .join(shards.withColumn("part", F.pmod(F.xxhash64("shard"), F.lit(dealt)).cast("int")), ["size", "part"]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                of, ids = (np.frombuffer(row[c], "<i8") for c in ("query_ids", "ids"))
                found = best_in_tile(of, np.frombuffer(row["query_data"], "<i8").reshape(len(of), -1), ids, np.frombuffer(row["data"], "<i8").reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of), pa.array([row["shard"]] * len(of), pa.int64()), pa.array(found, pa.list_(pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())])))],
                    ["query_id", "shard", "best"])

    lists, groups = tiles.mapInArrow(best, f"query_id bigint, shard bigint, best {LIST}"), n_shards
    while True:
        groups = -(-groups // FAN_IN)
        lists = (lists.groupBy("query_id", F.pmod(F.xxhash64("shard"), F.lit(groups)).alias("shard"))
                 .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k).alias("best")))
        if groups == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.loss")).alias("score"))
