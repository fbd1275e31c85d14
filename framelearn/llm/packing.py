"""Packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; all other pieces stay whole. Pieces
are packed by a genetic algorithm whose genes are whole sequences: a child takes
well-filled sequences from one parent, drops the other parent's sequences that
hold the same pieces, and puts the displaced pieces where they fit best.

Pieces are dealt into groups of bounded size. Several islands work on each
group with seeds of their own and exchange their best packings between eras.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelearn.llm.encoding import encode
from framelearn.llm.tables import stored

GROUP_PIECES = 4096
ISLANDS = 2
ERAS = 2
POPULATION = 4
CHILDREN = 8  # per island and era, at most one for each sequence that could be saved
TRADES = 12  # rounds of trading for each child, at most one for each sequence that could be saved
EMPTIED = 3  # sequences dissolved for a round of trading

Packing = list[list[int]]  # pieces of each sequence


def best_fit(lengths: list[int], capacity: int, packed: Packing, loose: list[int]) -> Packing:
    """Adds ``loose`` pieces to ``packed``, longest first, each where the least
    room is left over."""
    room = [capacity - sum(lengths[i] for i in pieces) for pieces in packed]
    by_room: dict[int, list[int]] = {}
    free = 0  # bit r is set while some sequence has room r
    for b, r in enumerate(room):
        by_room.setdefault(r, []).append(b)
        free |= 1 << r
    packed = [list(pieces) for pieces in packed]
    for i in sorted(loose, key=lambda i: (-lengths[i], i)):
        fits = free >> lengths[i]
        if fits:
            r = lengths[i] + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                free ^= 1 << r
        else:
            r, b = capacity, len(packed)
            packed.append([])
        packed[b].append(i)
        by_room.setdefault(r - lengths[i], []).append(b)
        free |= 1 << (r - lengths[i])
    return packed


def cross(lengths: list[int], capacity: int, one: Packing, other: Packing, rng: np.random.Generator) -> Packing:
    """A child of ``one`` with some of the fullest sequences of ``other``."""
    full = sorted(other, key=lambda pieces: -sum(lengths[i] for i in pieces))[:max(1, len(other) // 2)]
    chosen = [full[k] for k in rng.permutation(len(full))[:max(1, len(full) // 2)]]
    taken = {i for pieces in chosen for i in pieces}
    kept = [pieces for pieces in one if taken.isdisjoint(pieces)]
    placed = taken.union(*kept)
    return best_fit(lengths, capacity, chosen + kept, [i for i in range(len(lengths)) if i not in placed])


@lru_cache(maxsize=256)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of every piece and every pair among ``n`` pieces; ``n`` stands for none."""
    one, two = np.triu_indices(n + 1, 1)
    return np.append(one, n), np.append(two, n)


def _sums(lengths: np.ndarray) -> np.ndarray:
    """Total lengths of ``_pairs``."""
    one, two = _pairs(len(lengths))
    padded = np.append(lengths, 0)
    return padded[one] + padded[two]


def trade(lengths: np.ndarray, capacity: int, packed: Packing, rng: np.random.Generator) -> Packing:
    """``packed`` after its emptiest sequences and a random one are dissolved. Their
    pieces are traded, up to two for up to two, wherever that fills a sequence
    better, and those left over are placed by best fit."""
    size = lengths.tolist()
    room = [capacity - sum(size[i] for i in pieces) for pieces in packed]
    out = {*np.argsort(np.array(room), kind="stable")[-EMPTIED:].tolist(), int(rng.integers(len(packed)))}
    loose = [i for b in out for i in packed[b]]
    result = [pieces for b, pieces in enumerate(packed) if b not in out]
    room = [r for b, r in enumerate(room) if b not in out]
    offers = None
    for at in rng.permutation(len(result)).tolist():
        if not room[at]:
            continue
        if offers is None:
            sums = _sums(lengths[loose])
            order = np.argsort(sums, kind="stable")
            offers = sums[order]
        own = _sums(lengths[result[at]])
        best = np.searchsorted(offers, own + room[at], side="right") - 1
        gain = offers[best] - own
        k = gain.argmax()
        if gain[k] > 0:
            given, taken = [{int(side[n]) for side in _pairs(len(pieces))} for pieces, n in ((result[at], k), (loose, order[best[k]]))]
            result[at], loose = ([p for n, p in enumerate(result[at]) if n not in given] + [p for n, p in enumerate(loose) if n in taken],
                                 [p for n, p in enumerate(loose) if n not in taken] + [p for n, p in enumerate(result[at]) if n in given])
            room[at] -= int(gain[k])
            offers = None
    return best_fit(size, capacity, result, loose)


def settle(lengths: list[int], capacity: int, packed: Packing, rng: np.random.Generator) -> Packing:
    """``packed`` after rounds of trading: fewer where few sequences can be saved."""
    sizes, least = np.array(lengths), -(-sum(lengths) // capacity)
    for _ in range(min(TRADES, len(packed) - least)):
        if len(packed) <= least:
            break
        packed = trade(sizes, capacity, packed, rng)
    return packed


def fitness(lengths: list[int], packed: Packing) -> tuple[int, int]:
    """Few sequences first, then uneven filling, which leaves usable room."""
    return -len(packed), sum(sum(lengths[i] for i in pieces) ** 2 for pieces in packed)


def evolve(lengths: list[int], capacity: int, guests: list[Packing], seed: int) -> Packing:
    """The best packing of one island after an era. It starts from ``guests`` and
    greedy packings, and ends early once no packing could have fewer sequences."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    people = guests or [settle(lengths, capacity, best_fit(lengths, capacity, [], list(range(len(lengths)))), rng)]
    while len(people) < POPULATION and len(min(people, key=len)) > least:
        start = best_fit(lengths, capacity, [], rng.permutation(len(lengths))[:len(lengths) // 2].tolist())
        placed = {i for pieces in start for i in pieces}
        people.append(best_fit(lengths, capacity, start, [i for i in range(len(lengths)) if i not in placed]))
    for _ in range(min(CHILDREN, len(min(people, key=len)) - least)):
        if len(min(people, key=len)) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=len(people) < 2)
        people.append(settle(lengths, capacity, cross(lengths, capacity, people[a], people[b], rng), rng))
        people = sorted(people, key=lambda p: fitness(lengths, p), reverse=True)[:POPULATION]
    return max(people, key=lambda p: fitness(lengths, p))


def _labels(packed: Packing, size: int) -> list[int]:
    label = [0] * size
    for b, pieces in enumerate(packed):
        for i in pieces:
            label[i] = b
    return label


def _packing(label: list[int]) -> Packing:
    packed: Packing = [[] for _ in range(max(label, default=-1) + 1)]
    for i, b in enumerate(label):
        packed[b].append(i)
    return packed


def pack_groups(groups: DataFrame, capacity: int) -> DataFrame:
    """``groups`` (``group, lengths``) with ``label``, each piece's sequence.

    Every era works on (group, island) rows in parallel. In between, the islands
    of a group are handed each other's best packings.
    """
    def era(batches):
        for batch in batches:
            rows = batch.to_pylist()
            best = [evolve(r["lengths"], capacity, [_packing(g) for g in r["guests"]], r["island"] + ISLANDS * r["era"]) for r in rows]
            yield pa.RecordBatch.from_pydict({
                "group": [r["group"] for r in rows], "island": [r["island"] for r in rows], "lengths": [r["lengths"] for r in rows],
                "label": [_labels(p, len(r["lengths"])) for p, r in zip(best, rows)], "size": [len(p) for p in best]})

    state = groups.withColumn("guests", F.array().cast("array<array<bigint>>"))
    for number in range(ERAS):
        islands = (state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).withColumn("era", F.lit(number))
                   .repartition("group", "island"))
        best = islands.mapInArrow(era, "group bigint, island bigint, lengths array<bigint>, label array<bigint>, size bigint")
        state = best.groupBy("group").agg(F.first("lengths").alias("lengths"), F.collect_list("label").alias("guests"),
                                          F.min_by("label", F.struct("size", "island")).alias("label"))
    return state.select("group", "label")


def pieces(docs: DataFrame, config: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of every piece of every document.
    A document is its token ids and a closing ``end_id``."""
    encoded = encode(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), config, "_text")
    ended = encoded.select("_key", F.concat(F.coalesce("ids", F.lit(bytearray())), F.lit(bytearray(end_id.to_bytes(4, "little")))).alias("data"))
    size = 4 * capacity
    cut_up = ended.select("_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor((F.octet_length("data") - 1) / size).cast("int")),
        lambda n: F.substr("data", n * size + 1, F.lit(size)))).alias("piece", "part"))
    return cut_up.select(F.col("_key").alias(key), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("part") / 4).cast("long").alias("length"), F.crc32("part").alias("ids_crc32"))


def pack(docs: DataFrame, config: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.

    Pieces of full length are sequences of their own; the others share
    sequences. ``offset`` is gapless from 0 in each sequence. A null or empty
    text is a piece of one token. Repeated rows are packed like different ones.
    """
    numbered = stored(pieces(docs, config, capacity, end_id, key, text).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    full = numbered.where(F.col("length") == capacity).select(
        key, "piece", "start", "length", "ids_crc32", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.where(F.col("length") < capacity)
    n_groups = max(1, -(-short.count() // GROUP_PIECES))
    grouped = short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(n_groups)))
    lists = grouped.groupBy(F.col("_group").alias("group")).agg(F.array_sort(F.collect_list(F.struct("_row", "length"))).alias("rows"))
    packed = stored(lists.select("group", "rows.length").withColumnRenamed("length", "lengths").transform(pack_groups, capacity), "packing")
    # Labels follow the order of rows in their group.
    placed = (lists.join(packed, "group")
              .select("group", F.inline(F.arrays_zip("rows._row", "label"))))
    before = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    shared = (grouped.join(placed.select("_row", (F.col("group") * (2 * GROUP_PIECES) + F.col("label")).alias("sequence_id")), "_row")
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
    return full.unionByName(shared.select(*full.columns))
