"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words. Most windows occur once in a corpus, so
they are counted roughly first: every task fills a count-min sketch, and the
merged sketch never counts a window too low. Only windows that it counts twice
or more are then grouped exactly, by the smallest key of their documents. The
sketch has a fixed size; on inputs far beyond it more windows than necessary are
grouped exactly, but none is lost.

Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelearn.llm.encoding import slices
from framelearn.llm.tables import stored

ROWS_OF_CELLS = 2  # of the sketch; a window counts as often as the lower of its two cells
CELL_BITS = 28  # of a row's length, at most
SEGMENT_BITS = 16  # of the part of a row that is merged together
CHUNK_BYTES = 1 << 22  # of text whose windows are looked up together
PART_BYTES = 1 << 25  # of text whose repeated windows are grouped by one task
FLUSH_WINDOWS = 1 << 21  # windows that a task sketches before it hands them on
NO_KEY = np.iinfo(np.int64).max  # rows without a key come last
STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where those of each text begin, with
    the end as a last entry."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\t\n\v\f\r]", " ")
    split = pc.split_pattern(spaced, " ")
    filled = pc.not_equal(split.values, "")
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return split.values.filter(filled), ends[split.offsets.to_numpy()]


def _mixed(values: np.ndarray) -> np.ndarray:
    """``values`` scattered over all 64 bits, in place."""
    for shift in (31, 29):
        values *= STEP
        values ^= values >> np.uint64(shift)
    values *= STEP
    return values


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, the sum of one random number per byte and place."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    begins = ends[:-1] - ends[0]
    place = np.arange(len(data), dtype=np.int64) - np.repeat(begins, np.diff(ends))
    return np.add.reduceat(_mixed((place << 8 | data).astype(np.uint64) + np.uint64(1)), begins)


def windows(words: pa.Array, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that begins at each word, as far as one fits before its
    text ends, and the places of these words."""
    word = word_hashes(words)
    hashes = np.zeros(max(0, len(word) - length + 1), np.uint64)
    for k in range(length):
        hashes *= STEP
        hashes += word[k:k + len(hashes)]
    left = np.repeat(first[1:], np.diff(first))[:len(hashes)] - np.arange(len(hashes))
    starts = np.flatnonzero(left >= length)
    return _mixed(hashes[starts]), starts


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each window in a row of the sketch."""
    return (((hashes ^ np.uint64(row)) * STEP) >> np.uint64(64 - bits)).astype(np.uint32)


def _as_gaps(cells: np.ndarray) -> bytes:
    """Ascending ``cells`` as the steps between them, one byte each; 255 leads on
    to the next byte."""
    gaps = np.diff(cells, prepend=0)
    lead = gaps // 255
    steps = np.full(len(cells) + lead.sum(), 255, np.uint8)
    steps[np.cumsum(lead + 1) - 1] = gaps % 255
    return steps.tobytes()


def _from_gaps(data: memoryview) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def repeated_cells(chunks: DataFrame, length: int, bits: int) -> list[np.ndarray]:
    """For each row of the sketch, one bit per cell: set where all tasks together
    have counted two windows or more."""
    def sketch(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(held) if held else np.zeros(0, np.uint64)
        for row in range(ROWS_OF_CELLS):
            cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
            cells = np.repeat(cells, counts.clip(max=2))  # more than two makes no difference
            segments, begins = np.unique(cells >> SEGMENT_BITS, return_index=True)
            parts = np.split((cells % (1 << SEGMENT_BITS)).astype(np.int64), begins[1:]) if len(segments) else []
            yield pa.RecordBatch.from_pydict({"row": pa.array([row] * len(segments), pa.int32()), "segment": pa.array(segments, pa.int32()),
                                              "cells": pa.array(map(_as_gaps, parts), pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lot in batch.column("rows"):
                held.append(windows(*split_words(_unpacked(lot).column("_text")), length)[0])
                size += len(held[-1])
                if size >= FLUSH_WINDOWS:
                    yield from sketch(held)
                    held, size = [], 0
        yield from sketch(held)
        pa.default_memory_pool().release_unused()  # the worker lives on

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << SEGMENT_BITS, np.int64)
        for cells in table.column("cells"):
            total += np.bincount(_from_gaps(cells.as_buffer()), minlength=len(total))
        return table.select(["row", "segment"]).slice(0, 1).append_column("bits", pa.array([np.packbits(total > 1).tobytes()], pa.binary()))

    merged = (chunks.select("rows").mapInArrow(count, "row int, segment int, cells binary")
              .groupBy("row", "segment").applyInArrow(merge, "row int, segment int, bits binary"))
    repeated = [np.zeros(1 << (bits - 3), np.uint8) for _ in range(ROWS_OF_CELLS)]
    size = 1 << (SEGMENT_BITS - 3)
    for part in merged.collect():
        repeated[part.row][part.segment * size:(part.segment + 1) * size] = np.frombuffer(part.bits, np.uint8)
    return repeated


def _chunked(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` packed together as ``_chunk, size, rows``: a chunk has about
    ``CHUNK_BYTES`` bytes of text, in several compressed lots."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch):
                sink, size = pa.BufferOutputStream(), part.column("_text").nbytes
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as lot:
                    lot.write_batch(part)
                yield pa.RecordBatch.from_pydict({"_chunk": [chunk], "size": [size], "rows": [sink.getvalue().to_pybytes()]})
                held += size
                if held >= CHUNK_BYTES:
                    chunk, held = chunk + 1, 0

    return docs.mapInArrow(pack, "_chunk bigint, size bigint, rows binary")


def _unpacked(lot: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(lot.as_buffer()).read_next_batch()


def _least(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``hashes`` in order, with the smallest of the keys of each."""
    order = np.argsort(hashes)
    hashes, keys = hashes[order], keys[order]
    begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[begins], np.minimum.reduceat(keys, begins) if len(begins) else keys


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit ``numbers``, first the lowest byte of each and so on, which
    compresses well where the high bytes hardly differ."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for data in column]


def earlier_windows(chunks: DataFrame, length: int, bits: int, parts: int) -> DataFrame:
    """``_chunk, hashes, keys``: windows of a chunk that begin in a document with a
    smaller key elsewhere, with the smallest such key.

    Each lot of a chunk first settles its own windows, so that a window in very
    many documents comes once per lot.
    """
    repeated = chunks.sparkSession.sparkContext.broadcast(repeated_cells(chunks, length, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, lot in zip(batch.column("_chunk").to_pylist(), batch.column("rows")):
                part = _unpacked(lot)
                words, first = split_words(part.column("_text"))
                hashes, starts = windows(words, first, length)
                keys = np.repeat(_keys(part.column("_key")), np.diff(first))[starts]
                maybe = np.ones(len(hashes), bool)
                for row, known in enumerate(repeated.value):
                    cells = _cells(hashes, row, bits)
                    maybe &= (known[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                if not maybe.any():
                    continue
                found, least = _least(hashes[maybe], keys[maybe])
                dealt = (found % np.uint64(parts)).astype(np.int64)
                order = np.argsort(dealt, kind="stable")
                shares, begins = np.unique(dealt[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "part": shares, "_chunk": pa.array([one] * len(shares), pa.int64()),
                    "hashes": pa.array([_packed(a) for a in np.split(found[order], begins[1:])], pa.binary()),
                    "keys": pa.array([_packed(a) for a in np.split(least[order], begins[1:])], pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        hashes, keys = _numbers(table.column("hashes"), "<u8"), _numbers(table.column("keys"), "<i8")
        known, least = _least(np.concatenate(hashes), np.concatenate(keys))
        chunk, lists = [], []
        for one, own, key in zip(table.column("_chunk").to_pylist(), hashes, keys):
            global_least = least[np.searchsorted(known, own)]
            late = global_least < key
            if late.any():
                chunk.append(one)
                lists.append((_packed(own[late]), _packed(global_least[late])))
        return pa.table({"_chunk": pa.array(chunk, pa.int64()), "hashes": pa.array([a for a, _ in lists], pa.binary()),
                         "keys": pa.array([b for _, b in lists], pa.binary())})

    return (chunks.mapInArrow(candidates, "part bigint, _chunk bigint, hashes binary, keys binary")
            .groupBy("part").applyInArrow(settle, "_chunk bigint, hashes binary, keys binary"))


def _keys(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column, int(NO_KEY)).to_numpy(zero_copy_only=False)


def remove(docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_removed`` and ``kept``, the
    words that stay, joined by single spaces.

    A word goes when it lies in a window of ``length`` words that also begins in
    a document with a smaller key. All windows are those of the input. Keys are
    integers; rows without one come after all others, and rows that share a key
    leave each other alone. Null texts have no words, and texts shorter than a
    window keep theirs.
    """
    chunks = stored(_chunked(docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))), "passages")
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # About one cell per byte, some seven per window, up to the fixed size.
    bits = min(CELL_BITS, max(SEGMENT_BITS, int(size).bit_length()))
    earlier = earlier_windows(chunks, length, bits, max(1, size // PART_BYTES))

    def take_out(_, left: pa.Table, right: pa.Table) -> pa.Table:
        hashes, keys = (np.concatenate([np.zeros(0, kind), *_numbers(right.column(c), kind)]) for c, kind in (("hashes", "<u8"), ("keys", "<i8")))
        docs = pa.Table.from_batches(map(_unpacked, left.column("rows"))).combine_chunks().to_batches()[0]
        words, first = split_words(docs.column("_text"))
        found, starts = windows(words, first, length)
        own = np.repeat(_keys(docs.column("_key")), np.diff(first))[starts]
        known, least = _least(np.concatenate([hashes, found]), np.concatenate([keys, own]))
        late = starts[least[np.searchsorted(known, found)] < own]
        edges = np.bincount(late, minlength=len(words) + length) - np.bincount(late + length, minlength=len(words) + length)
        stays = np.cumsum(edges)[:len(words)] == 0
        ends = np.append(0, np.cumsum(stays))[first]
        kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(stays)))
        n_words = np.diff(first)
        pa.default_memory_pool().release_unused()  # the worker lives on
        return pa.table({"_key": docs.column("_key"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_words - np.diff(ends), pa.int64()),
                         "kept": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())})

    return (chunks.groupBy("_chunk").cogroup(earlier.groupBy("_chunk"))
            .applyInArrow(take_out, "_key bigint, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("_key", key))
