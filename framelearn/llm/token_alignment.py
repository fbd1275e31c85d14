"""Alignment of two tokenizers' tokens of the same text.

Both token sequences spell the same bytes. Where a token of each ends at the same
byte, the text is cut into groups, and all tokens of a group are linked with each
other. Neither tokenizer has tokens that reach over the border from a word to a
following space, so a text is the sequence of its words, and each distinct word
of a batch is encoded and aligned once.

How many documents link two ids is counted over the whole corpus. The counts are
as many as pairs of ids that ever meet; they are handed to the tasks in slices of
bounded size.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from framelearn.llm.encoding import slices
from framelearn.llm.tables import stored

SLICE_PAIRS = 1 << 23  # pairs of ids whose counts a task holds at once
JOINED_WORDS = 1 << 10  # words that are encoded in one go
BORDER = r"([^\s\pZ\x0b\x1c-\x1f\x{85}]) "  # from a word to a following space
# How the byte-level tokenizer splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_model(name: str, folder: str | None = None) -> bytes:
    """The piece tokenizer file ``name``, which is what executors are sent."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Aligner:
    """Aligns a byte-level tokenizer (a rank file's text) with a piece tokenizer
    (its file's bytes)."""

    def __init__(self, ranks: str, model: bytes):
        known = {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.first = Encoding("first", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = pa.array(sorted(known, key=known.get), pa.large_binary())
        pieces = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = pa.array(pieces, pa.large_binary())
        self.cuts_words = not any(regex.search(rb"[^ ] ", piece) for piece in pieces)
        self.width = len(pieces)
        self.code = np.dtype("<u4") if len(known) * self.width <= 1 << 32 else np.dtype("<u8")
        largest = max(len(known), self.width)
        # Written ids with each mark that can follow one: | closes the first side, ; the second.
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(largest)], pa.large_string())

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words with the space before them, and where those of each text begin."""
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.binary_join_element_wise(nothing, pc.fill_null(texts.cast(pa.large_string()), ""), space)
        if not self.cuts_words or pc.any(pc.match_substring(spaced, "\0")).as_py():
            return spaced, np.arange(len(texts) + 1)
        cut = pc.split_pattern(pc.replace_substring_regex(spaced, BORDER, "\\1\0 "), "\0")
        return cut.values, cut.offsets.to_numpy().astype(np.int64)

    def tokens(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray, bool]]:
        """Ids of both tokenizers for parts of ``words``, in order, and whether
        they spell the part. A part is as long as they do, or a single word."""
        text = "".join(words)
        a = np.array(self.first.encode_ordinary(text), np.int64)
        b = np.array(self.second.encode(text[1:]) or [self.second.piece_to_id("▁")], np.int64)  # it adds the first space itself
        right = all(spelled == text.encode() for spelled in (_joined(self.first_bytes, a), _joined(self.second_bytes, b)))
        if right or len(words) == 1:
            return [(a, b, right)] if right else [(a[:0], b[:0], False)]
        half = len(words) // 2
        return self.tokens(words[:half]) + self.tokens(words[half:])

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes at which tokens of both sides end, and how many tokens of each
        side end up to there."""
        ends = [pc.binary_length(known.take(pa.array(ids))).to_numpy().cumsum().tolist() for known, ids in ((self.first_bytes, a), (self.second_bytes, b))]
        place = [dict(zip(end, range(1, len(end) + 1))) for end in ends]
        common = sorted(place[0].keys() & place[1].keys())
        return np.array(common, np.int64), *(np.array([0, *map(p.__getitem__, common)], np.int64) for p in place)

    def align_words(self, words: list[str]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Tokens of each side, groups, and whether they spell the word, as rows of
        numbers; the codes of all links; the written groups, each with its mark."""
        # White space at the end of a word would run on into the next.
        open_ended = [i for i, w in enumerate(words) if w[-1:].isspace()]
        order = [i for i in range(len(words)) if not words[i][-1:].isspace()]
        parts = [self.tokens([words[i] for i in order[at:at + JOINED_WORDS]]) for at in range(0, len(order), JOINED_WORDS)]
        parts += [self.tokens([words[i]]) for i in open_ended]
        order += open_ended
        wrong = np.zeros(len(words), bool)
        size = np.array([len(words[i].encode()) for i in order], np.int64)
        # A part that isn't spelled is one word, found by how far the others reach.
        at = 0
        ends = np.cumsum(size)
        for a, b, right in (part for found in parts for part in found):
            if right:
                at += len(_joined(self.first_bytes, a))
            else:
                place = np.searchsorted(ends, at, side="right")
                wrong[place] = True
                at = ends[place]
        size[wrong[:len(size)]] = 0
        a, b = (np.concatenate([np.zeros(0, np.int64), *[part[side] for found in parts for part in found]]) for side in (0, 1))
        common, cut_a, cut_b = self.groups(a, b)
        n_a, n_b = np.diff(cut_a), np.diff(cut_b)
        last = np.searchsorted(common, np.cumsum(size), side="right")  # groups up to each word's end
        # Links: every token of the first side beside each of its group's second side.
        group = np.repeat(np.arange(len(n_a)), n_a)
        many = n_b[group]
        begin = np.cumsum(many) - many
        links = np.repeat(a, many) * self.width + b[np.arange(many.sum()) - np.repeat(begin - cut_b[group], many)]
        # Text: the first side of a group, then its second.
        largest = len(self.written) // 3
        written = np.zeros(len(a) + len(b), np.int64)
        a_marked, b_marked = a.copy(), b.copy()
        a_marked[cut_a[1:] - 1] += largest
        b_marked[cut_b[1:] - 1] += 2 * largest
        written[np.arange(len(a)) + cut_b[group]] = a_marked
        written[np.arange(len(b)) + cut_a[1:][np.repeat(np.arange(len(n_b)), n_b)]] = b_marked
        items = self.written.take(pa.array(written))
        item_ends = np.frombuffer(items.buffers()[1], np.int64, len(items) + 1)
        links_up_to = np.append(0, np.cumsum(n_a * n_b))
        numbers = np.zeros((len(words), 4), np.int64)
        upto = np.append(0, last)
        numbers[:, 0], numbers[:, 1], numbers[:, 2] = (np.diff(cut[upto]) for cut in (cut_a, cut_b, np.arange(len(common) + 1)))
        numbers[:, 3] = ~wrong
        back = np.argsort(np.array(order, np.int64))
        link_bytes = _strings(links_up_to[upto] * self.code.itemsize, links.astype(self.code).tobytes())
        texts = _strings(item_ends[(cut_a + cut_b)[upto]], items.buffers()[2])
        return numbers[back], link_bytes.take(pa.array(back)), texts.take(pa.array(back))

    def align(self, texts: pa.Array) -> dict[str, list]:
        """Numbers, digest and distinct links of each text."""
        words, first = self.split(texts)
        coded = words.dictionary_encode()
        numbers, links, written = self.align_words(coded.dictionary.to_pylist())
        index = coded.indices.to_numpy()
        totals = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(numbers[index], axis=0)])[first]
        sizes = np.diff(totals, axis=0)
        sound = (sizes[:, 3] == np.diff(first)) & pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
        rows: dict[str, list] = {c: (sizes[:, i] * sound).tolist() for i, c in enumerate(("n_a", "n_b", "n_groups"))}
        rows |= {"n_links": [], "groups_sha256": [], "pairs": [], "times": []}
        links, written = links.take(coded.indices), written.take(coded.indices)
        link_at, text_at = (np.frombuffer(x.buffers()[1], np.int64, len(x) + 1)[first] for x in (links, written))
        codes, text = (memoryview(x.buffers()[2] or b"") for x in (links, written))
        for i, right in enumerate(sound):
            own = np.frombuffer(codes[link_at[i]:link_at[i + 1]], self.code) if right else np.zeros(0, self.code)
            pairs, times = np.unique(own, return_counts=True)
            rows["n_links"].append(len(own))
            rows["groups_sha256"].append(sha256(text[text_at[i]:text_at[i + 1] - 1]).hexdigest() if right else "")
            rows["pairs"].append(pairs.tobytes())
            rows["times"].append(times.astype("<u4").tobytes())
        return rows


def _strings(ends: np.ndarray, data) -> pa.Array:
    """Binary values that lie side by side in ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data or b"")])


def _joined(known: pa.Array, ids: np.ndarray) -> bytes:
    taken = known.take(pa.array(ids))
    return (taken.buffers()[2] or b"") and taken.buffers()[2].to_pybytes()


@lru_cache(maxsize=1)
def aligner(ranks: str, model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python worker."""
    return Aligner(ranks, model)


def _pair_counts(aligned: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """``pair, n``: in how many rows two ids are linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = aligner(ranks, model).code
        for batch in batches:
            for part in slices(batch):
                pairs, n = np.unique(np.concatenate([np.zeros(0, code), *[np.frombuffer(p.as_buffer(), code) for p in part.column(0)]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, ranks: str, model: bytes, key: str = "doc_id", text: str = "text", slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """One row per document: key, ``n_a, n_b`` (tokens), ``n_groups, n_links,
    n_best, count_sum, groups_sha256``.

    A link's count is the number of documents that link its two ids. ``n_best``
    are the links whose count is the highest of their first id, ``count_sum``
    adds the counts of all links. The digest is that of the groups, written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that the tokenizers
    spell differently, have no tokens: zeros and an empty digest. Repeated rows
    count as documents of their own.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = aligner(ranks, model).align(part.column("_text"))
                columns = [*numbers, "groups_sha256", "pairs", "times"]
                yield pa.RecordBatch.from_arrays([part.column("_key"), *[pa.array(found[c]) for c in columns]], ["_key", *columns])

    kind = docs.schema[key].dataType.simpleString()
    aligned = stored(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        work, f"_key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary")
        .withColumn("_row", F.monotonically_increasing_id()), "alignment")
    counts = stored(_pair_counts(aligned, ranks, model), "pair_counts")
    n_slices = max(1, -(-counts.count() // slice_pairs))
    width = aligner(ranks, model).width
    first_id = F.floor(F.col("pair") / width)
    sums = []
    for number in range(n_slices):
        own = counts.where(F.pmod(first_id, F.lit(n_slices)) == number).toArrow()
        sums.append(_looked_up(aligned, own, width, ranks, model))
    looked_up = sums[0]
    for more in sums[1:]:
        looked_up = looked_up.unionByName(more)
    if n_slices > 1:
        looked_up = looked_up.groupBy("_row").agg(*[F.first(c).alias(c) for c in ("_key", *numbers, "groups_sha256")],
                                                  F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return looked_up.select(F.col("_key").alias(key), *numbers, "n_best", "count_sum", "groups_sha256")


def _looked_up(aligned: DataFrame, counts: pa.Table, width: int, ranks: str, model: bytes) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` over the pairs in ``counts``,
    which holds all pairs of a first id or none."""
    pairs, n = (counts.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    ids, begins = np.unique(pairs // width, return_index=True)
    highest = np.repeat(np.maximum.reduceat(n, begins), np.diff(np.append(begins, len(n)))) if len(ids) else n
    known = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == highest))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        code = aligner(ranks, model).code
        for batch in batches:
            found = []
            for own, times in zip(batch.column("pairs"), batch.column("times")):
                own, times = np.frombuffer(own.as_buffer(), code).astype(np.int64), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                at = np.searchsorted(pairs, own).clip(max=max(0, len(pairs) - 1))
                held = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                at, times = at[held], times[held]
                found.append((int(times[best[at]].sum()), int((times * n[at]).sum())))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array([a for a, _ in found], pa.int64()),
                                              pa.array([b for _, b in found], pa.int64())], [*kept, "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(work, f"{fields}, n_best bigint, count_sum bigint")
