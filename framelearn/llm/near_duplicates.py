"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two sets that are similar enough share a token among the first few of each, for
any order of all tokens. The join uses two orders, both with rare tokens first:
a shared token under the first order proposes a pair, a shared token under the
second must confirm it, and only then are whole sets compared. Equal sets are
joined beforehand and take part once.

How rare a token is comes from a table of counts of fixed size. The counts only
shape the orders, so chance collisions in it cost time but never a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelearn.llm.components import components
from framelearn.llm.encoding import add_column
from framelearn.llm.tables import lookup, stored

TOKEN_BYTES = 6  # of an n-gram's hash
CELLS = 1 << 22  # of the table of counts
CHUNK = 1 << 16  # cells that are added up together
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt)) * MIX
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``words``-grams of each text. A text with
    fewer words has its whole sequence as its only one; one without words has none."""
    # Lower-casing comes second: it misreads arrays that are slices of others.
    spaced = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\t\n\v\f\r]", " ")
    split = pc.split_pattern(pc.ascii_lower(spaced), " ")
    coded = split.values.dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    order = coded.indices.to_numpy()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[order]
    word = hashes[order][filled]
    ends = np.append(0, np.cumsum(filled))[split.offsets.to_numpy()]
    rolled = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled = _mixed(rolled, k + 1) + word[k:k + len(rolled)]
    rolled = _mixed(rolled, words) >> np.uint64(64 - 8 * TOKEN_BYTES)
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            short = np.frombuffer(blake2b(word[a:b].tobytes(), digest_size=8).digest(), "<u8")
            sets.append((short >> np.uint64(64 - 8 * TOKEN_BYTES))[:b - a])
    return sets


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), dtype=np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel()


def token_levels(sets: DataFrame) -> np.ndarray:
    """For each cell, the logarithm of how many sets hold a token of that cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((CELLS // CHUNK, CHUNK), dtype=np.uint32)
        for batch in batches:
            for tokens in batch.column(0):
                np.add.at(cells.reshape(-1), _unpack(tokens.as_py()) % np.uint64(CELLS), 1)
        for chunk, counts in enumerate(cells):
            rough = counts.clip(max=65535).astype("<u2")  # a rough count is enough up there
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [rough.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, dtype=np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), "<u2")
        return pa.table({"chunk": table.column("chunk")[:1], "levels": [np.log2(total + 1).astype(np.uint8).tobytes()]})

    chunks = (sets.select("tokens").mapInArrow(count, "chunk bigint, counts binary")
              .groupBy("chunk").applyInArrow(add, "chunk bigint, levels binary").orderBy("chunk").collect())
    return np.frombuffer(b"".join(bytes(c["levels"]) for c in chunks), np.uint8)


def _heads(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, n`` with the first tokens under two orders, as many as any
    partner needs, and two ``peers`` tokens that very similar sets mostly share."""
    levels = sets.sparkSession.sparkContext.broadcast(token_levels(sets))

    def work(batch: pa.RecordBatch) -> pa.Array:
        found = []
        for data in batch.column("tokens"):
            tokens = _unpack(data.as_py())
            size = len(tokens) - -(-percent * len(tokens) // 100) + 1
            level = levels.value[tokens % np.uint64(CELLS)].astype(np.uint64) << np.uint64(56)
            heads = {"n": len(tokens), "peers": [int(_mixed(tokens, k).min() >> np.uint64(1)) for k in (3, 4)]}
            for order, name in ((1, "first"), (2, "second")):
                rank = level | (_mixed(tokens, order) >> np.uint64(8))
                near = np.argpartition(rank, size - 1)[:size]
                heads[name] = tokens[near[np.argsort(rank[near])]].tolist()
            found.append(heads)
        longs = pa.list_(pa.int64())
        return pa.array(found, pa.struct([("n", pa.int64()), ("first", longs), ("second", longs), ("peers", longs)]))

    longs = "array<bigint>"
    return stored(add_column(sets.select("set_id", "tokens"), "heads", f"struct<n:bigint,first:{longs},second:{longs},peers:{longs}>", work)
                  .select("set_id", "heads.*"), "heads")


def _spare(side: str, percent: int) -> Column:
    """How many tokens of ``side`` the other set may lack."""
    both = F.col("n_a") + F.col("n_b")
    return F.col(f"n_{side}") - F.ceil(percent * both / (100 + percent))


def _compare(proposed: DataFrame, heads: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``proposed`` that the second order confirms and
    whose whole sets are similar."""
    for s in ("a", "b"):
        proposed = proposed.join(heads.select(F.col("set_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("second").alias(f"second_{s}")), s)
    spare = {s: _spare(s, percent) for s in ("a", "b")}
    pairs = stored(proposed.where((spare["a"] >= 0) & (spare["b"] >= 0)).where(F.arrays_overlap(
        *[F.slice(f"second_{s}", 1, (F.greatest(spare[s], F.lit(0)) + 1).cast("int")) for s in ("a", "b")])).select("a", "b"), "pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "compared")
    compared = stored(sets.join(lookup(needed), "set_id").select("set_id", "tokens"), "compared_sets")
    both = pairs
    for s in ("a", "b"):
        both = both.join(compared.select(F.col("set_id").alias(s), F.col("tokens").alias(f"tokens_{s}")), s)

    def shared(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([len(np.intersect1d(_unpack(a.as_py()), _unpack(b.as_py()), assume_unique=True))
                         for a, b in zip(batch.column("tokens_a"), batch.column("tokens_b"))], pa.int64())

    size = (F.octet_length("tokens_a") + F.octet_length("tokens_b")) / TOKEN_BYTES
    return stored(add_column(both, "shared", "bigint", shared)
                  .where(100 * F.col("shared") >= percent * (size - F.col("shared"))).select("a", "b"), "similar")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all rows of ``sets`` (``set_id, tokens``) whose
    Jaccard similarity is at least ``percent`` / 100.

    Large groups of near copies would give a pair for any two members. So each
    set is first compared with one leader per token of ``peers``; the join then
    proposes only pairs that those links have not connected yet.
    """
    heads = _heads(sets, percent)
    peers = heads.select("set_id", F.explode("peers").alias("peer"))
    led = (peers.join(peers.groupBy("peer").agg(F.min("set_id").alias("a")), "peer")
           .where("a < set_id").select("a", F.col("set_id").alias("b")).distinct())
    links = _compare(led, heads, sets, percent)
    rooted = heads.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    postings = rooted.select("set_id", "n", F.coalesce("root", "set_id").alias("root"), F.posexplode("first").alias("place", "token"))
    left, right = (postings.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "root", "place")]) for s in ("a", "b"))
    proposed = (left.join(right, "token").where("set_id_a < set_id_b AND root_a != root_b")
                .where((F.col("place_a") <= _spare("a", percent)) & (F.col("place_b") <= _spare("b", percent)))
                .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())
    return links.unionByName(_compare(proposed, heads, sets, percent))


def group(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` (distinct n-grams), ``component_id``.

    Documents are linked when their n-gram sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest key that links
    lead to. Documents without words, null texts among them, are linked with
    nothing. Repeated rows are in one component.
    """
    def sets_of(batch: pa.RecordBatch) -> pa.Array:
        sets = ngram_sets(batch.column("_text"), words)
        return pa.array([{"n": len(s), "same": blake2b(s.tobytes(), digest_size=16).digest(), "tokens": _pack(s)} for s in sets],
                        pa.struct([("n", pa.int64()), ("same", pa.binary()), ("tokens", pa.binary())]))

    every = stored(add_column(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "set",
                              "struct<n:bigint,same:binary,tokens:binary>", sets_of)
                   .select("_key", "set.*", F.monotonically_increasing_id().alias("set_id")), "ngram_sets")
    classes = stored(every.where("n > 0").groupBy("same").agg(F.min("_key").alias("least_key"), F.min("set_id").alias("set_id")), "classes")
    distinct = every.join(lookup(classes.select("set_id")), "set_id").select("set_id", "tokens")
    roots = components(similar_sets(distinct, percent))
    rooted = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rooted.groupBy("root").agg(F.min("least_key").alias("component_id"))
    named = rooted.join(least, "root").select("same", "component_id")
    return every.select("_key", "n", "same").join(named, "same", "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_key").alias("component_id"))
