"""Assignment of rows to shards by a weighted hash tree.

Shards hang below racks and racks below regions. A row descends from the root:
at every level each child draws a number from the hash of (row key, child) and
the child's weight, and the lowest draw wins. A child's draw depends on nothing
but its own weight, so a change of weights moves rows only into or out of the
subtrees whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelearn.llm.tables import stored, text_or_empty


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Leaves carry a shard number and a weight; the
    weight of an inner node is the sum below it."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def layout(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Node:
    """A tree of equal shards, filled in order. When all regions are full, one
    more shard opens a region of its own and so takes rows only into itself."""
    racks = [Node(f"rack{first // shards_per_rack}",
                  tuple(Node(f"shard{s}", shard=s)
                        for s in range(first, min(first + shards_per_rack, shards))))
             for first in range(0, shards, shards_per_rack)]
    return Node("root", tuple(Node(f"region{i // racks_per_region}", tuple(racks[i:i + racks_per_region]))
                              for i in range(0, len(racks), racks_per_region)))


def _draw(key: Column, node: Node) -> Column:
    """An exponential waiting time with the node's weight as its rate: the
    first of several children is each child with probability weight / total."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(unit) / node.weight


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` descends to. A null key is a key like any
    other."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    draws = [_draw(key, child) for child in tree.children]
    lowest = F.least(*draws)
    chosen = F.when(draws[0] == lowest, shard_of(key, tree.children[0]))
    for draw, child in zip(draws[1:], tree.children[1:]):
        chosen = chosen.when(draw == lowest, shard_of(key, child))
    return chosen


def place(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard and its slot there.

    Columns: the key, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``grown_shard``, the shard if
    one more were added. A null text counts as empty. Repeated rows get the same
    shard and slots of their own; an empty table gives no rows.

    Slots need no sort of a whole shard: rows are numbered within the part of
    the input they were read from, after the rows of earlier parts.
    """
    placed = stored(docs.select(
        F.col(key),
        (F.octet_length(text_or_empty(text)).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty(text)).alias("text_crc32"),
        shard_of(F.col(key), layout(shards)).cast("int").alias("shard"),
        shard_of(F.col(key), layout(shards + 1)).cast("int").alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row"),
    ), "placed").withColumn("_part", F.shiftright("_row", 33))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_part").orderBy("_row")
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "_part"])
            .select(key, "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_place")).cast("long").alias("slot"), "grown_shard"))
