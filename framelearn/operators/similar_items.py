"""Items that the same users rated alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 3000  # items on each side of a tile, about
TILE_RATINGS = 16_000_000  # ratings that a tile gets on average, at most
LEAST_BLOCKS = 8  # for small inputs, so that several tasks share the work
CHUNK_PAIRS = 1 << 20  # pairs of ratings multiplied at once
WIDE_PAIRS = 1 << 13  # pairs of one user from which on they are multiplied on their own


def _add(sums: np.ndarray, together: np.ndarray, batch: pa.RecordBatch) -> None:
    """Adds the products of all pairs of ratings in each row of ``batch``."""
    (begin, place, value), (other_begin, other_place, other_value) = [
        (batch.column(s).offsets.to_numpy(), *(f.to_numpy() for f in batch.column(s).values.flatten())) for s in ("one", "other")]
    size, other_size = np.diff(begin), np.diff(other_begin).astype(np.int64)
    pairs = size * other_size
    for row in np.flatnonzero(pairs >= WIDE_PAIRS):
        own, others = slice(*begin[row:row + 2]), slice(*other_begin[row:row + 2])
        cells = np.ix_(place[own], other_place[others])
        sums[cells] += np.outer(value[own], other_value[others])
        together[cells] += 1
    light = np.flatnonzero(pairs < WIDE_PAIRS)
    width = sums.shape[1]
    for rows in np.split(light, np.flatnonzero(np.diff(np.cumsum(pairs[light]) // CHUNK_PAIRS)) + 1):
        # Every rating on one side, repeated for each of the same user on the other.
        own = np.repeat(begin[rows] - np.cumsum(size[rows]) + size[rows], size[rows]) + np.arange(size[rows].sum())
        times = np.repeat(other_size[rows], size[rows])
        first = np.repeat(other_begin[rows], size[rows]) - np.cumsum(times) + times
        others = np.repeat(first, times) + np.arange(times.sum())
        cells = np.repeat(place[own].astype(np.int64) * width, times) + other_place[others]
        np.add.at(sums.reshape(-1), cells, np.repeat(value[own], times) * other_value[others])
        np.add.at(together.reshape(-1), cells, 1)


def _best(sums: np.ndarray, together: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row with any: the places, similarities and numbers of users of its
    ``k`` highest similarities above 0, ties to the smaller place."""
    for row, products in enumerate(sums):
        rounded = np.floor(products * 1e6 + 0.5).astype(np.int64)
        found = np.flatnonzero(rounded > 0)
        if len(found):
            order = rounded[found] * len(products) - found
            top = found[np.argpartition(-order, k - 1)[:k]] if len(found) > k else found
            yield row, top, rounded[top] / 1e6, together[row, top]


def similar_items(ratings: DataFrame, user: str, item: str, rating: str, k: int) -> DataFrame:
    """``item, rank, similar_<item>, similarity, n_users``: the ``k`` items most like each.

    ``ratings`` has one row per user and item. Two items are as similar as the
    cosine of their ratings' deviations from each user's mean, to 6 decimals; only
    positive similarities count, and ties go to the smaller item.

    Items are dealt into blocks. For every two blocks, one task takes the users
    who rated items of both, a batch at a time, and adds up the products of their
    ratings in a matrix of fixed size. It passes on only the best of each item.
    """
    mean = F.avg(F.col(rating).cast("double")).over(Window.partitionBy(user))  # at most one row per item
    rated = ratings.select(F.col(user).alias("user"), F.col(item).alias("item"), (F.col(rating) - mean).alias("deviation")).persist()
    squares = rated.groupBy("item").agg(F.sum(F.col("deviation") ** 2).alias("square"), F.count(F.lit(1)).alias("n")).where("square > 0").persist()
    size = squares.agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("n"), F.lit(0)).alias("ratings")).first()
    blocks = max(1, min(size.items, max(LEAST_BLOCKS, -(-size.items // BLOCK_ITEMS), -(-2 * size.ratings // TILE_RATINGS))))
    # Codes rise with the items and hold the block and the place in it.
    items = (squares.repartitionByRange(blocks, "item").sortWithinPartitions("item")
             .select("item", "square", F.monotonically_increasing_id().alias("code"))
             .withColumns({"block": F.shiftright("code", 33).cast("int"), "place": F.col("code").bitwiseAND((1 << 33) - 1).cast("int")}).persist())
    width = (items.agg(F.max("place")).first()[0] or 0) + 1

    def tile(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = (k.as_py() for k in key)
        sums, together = np.zeros((width, width)), np.zeros((width, width), np.int32)
        for batch in batches:
            _add(sums, together, batch)
        if one == other:
            np.fill_diagonal(sums, 0)
        sides = [(one, other, sums, together)] + ([(other, one, sums.T, together.T)] if one != other else [])
        for block, partner, products, users in sides:
            for place, places, similarity, n_users in _best(products, users, k):
                yield pa.RecordBatch.from_pydict({
                    "code": np.full(len(places), (block << 33) + place), "similar": (partner << 33) + places,
                    "similarity": similarity, "n_users": n_users.astype(np.int64)})

    parts = (rated.join(items, "item").groupBy("user", "block")
             .agg(F.collect_list(F.struct("place", (F.col("deviation") / F.sqrt("square")).alias("value"))).alias("ratings"))
             .groupBy("user").agg(F.collect_list(F.struct("block", "ratings")).alias("parts")))
    tiles = (parts.select("parts", F.explode("parts").alias("a"))
             .select("a", F.explode(F.filter("parts", lambda p: p["block"] >= F.col("a.block"))).alias("b"))
             .select(F.col("a.block").alias("first"), F.col("b.block").alias("second"), F.col("a.ratings").alias("one"), F.col("b.ratings").alias("other")))
    found = tiles.groupBy("first", "second").applyInArrow(tile, "code bigint, similar bigint, similarity double, n_users bigint")
    best = Window.partitionBy("code").orderBy(F.col("similarity").desc(), "similar")
    listed = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (listed.join(items.select("code", F.col("item").alias(item)), "code")
            .join(items.select(F.col("code").alias("similar"), F.col("item").alias(f"similar_{item}")), "similar")
            .select(item, "rank", f"similar_{item}", "similarity", "n_users"))
