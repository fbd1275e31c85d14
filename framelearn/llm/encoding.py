"""Exact tokenizer encoding and decoding of whole texts, however long.

Texts are encoded in Arrow batches. Where a tokenizer drops white space, words
are encoded once per worker and looked up afterwards, which gives the same ids
as encoding the text in one go and is many times faster.

A long text is cut into pieces that are encoded in parallel and joined in a
tree. The ends of two neighbours are wrong where the cut went through a word,
so a window around each join is encoded again and grown until it agrees with
both sides on a token; the ids beyond those tokens are then right as they are.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from framelearn.llm.tables import text_or_empty

PIECE_CHARS = 1 << 15  # longer texts are encoded in pieces of this many characters
WINDOW_CHARS = 64  # first reach of a window on either side of a join
CACHED_WORDS = 1 << 19  # words remembered by a worker before it starts afresh
CACHED_CHARS = 64  # longer words are not remembered
ROWS = 2000  # texts worked on at once
SLICE_BYTES = 1 << 21  # of these texts together; a single text may be longer


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text, which is what executors are sent."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes and decodes like the tokenizer it is made from, without special
    tokens added, truncation or padding."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, two, both, blank = (self._library(t) for t in ("a", "b", "a b", " \n"))
        self.drops_space = [i for i, _ in both] == [i for i, _ in one + two] and not blank
        self._words: dict[str, bytes] = {}
        self._set_up_latin(json.loads(config))
        size = self.tokenizer.get_vocab_size()
        self.strings = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.bytes_of = np.array([len(s.removesuffix(suffix)) for s in self.strings], dtype=np.int64)

    def _set_up_latin(self, config: dict) -> None:
        """Words of common Latin letters can go straight to the merges when the
        steps before them are composing, lower-casing and splitting by a
        pattern. Other words and other tokenizers take the library's full way."""
        steps = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])]
        splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self._pattern = None
        if (steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                and splits[0]["invert"] and splits[0]["behavior"] == "Removed"):
            self._pattern = regex.compile(splits[0]["pattern"]["Regex"])
            self._latin = regex.compile("[!-;=-~¡-¬®-įı-ɏ]+")
            byte_level = self.tokenizer.pre_tokenizer[1]
            self._as_bytes = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x250)}

    def _library(self, text: str) -> list[tuple[int, int]]:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, start) for i, (start, _) in zip(encoded.ids, encoded.offsets)]

    def _word(self, word: str) -> bytes:
        """(id, first character) of each token of ``word`` as 32-bit pairs."""
        plain = word.isascii() and word.isprintable() and "<" not in word
        pairs: list[int] = []
        if self._pattern and len(word) <= CACHED_CHARS and (plain or self._latin.fullmatch(word)):
            tokenize = self.tokenizer.model.tokenize
            for match in self._pattern.finditer(word.lower()):
                part, begin = match[0], match.start()
                if plain or part.isascii():
                    for token in tokenize(part):
                        pairs += (token.id, begin + token.offsets[0])
                else:
                    at = [i for i, c in enumerate(part, begin) for _ in c.encode()]
                    place = 0
                    for token in tokenize(part.translate(self._as_bytes)):
                        pairs += (token.id, at[place])
                        place += int(self.bytes_of[token.id])
        else:
            pairs += chain.from_iterable(self._library(word))
        found = array("I", pairs).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            self._words[word] = found
        return found

    def _looked_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Words of each text, where each word's tokens begin, and the tokens as
        pairs of id and first character in the word."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.values.dictionary_encode()
        known = self._words
        # Much faster than to_pylist for many short strings.
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        taken = pa.array([known.get(w) or self._word(w) for w in distinct], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(taken.buffers()[1], dtype=np.int64, count=len(taken) + 1) // 8
        data = taken.buffers()[2]
        pairs = np.frombuffer(data, dtype="<u4", count=2 * ends[-1]).reshape(-1, 2) if data else np.zeros((0, 2), "<u4")
        return split, ends, pairs

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The first two of ``tokens``, without the work for the third."""
        if not self.drops_space:
            return self.tokens(texts)[:2]
        split, ends, pairs = self._looked_up(pc.fill_null(texts.cast(pa.large_string()), ""))
        return ends[split.offsets.to_numpy()], pairs[:, 0]

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's tokens begin in the other two arrays (with the end
        as a last entry), the ids, and each token's first character."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.drops_space:
            found = [self._library(t) for t in texts.to_pylist()]
            pairs = np.array(list(chain.from_iterable(found)), dtype="<u4").reshape(-1, 2)
            return np.cumsum([0, *map(len, found)]), pairs[:, 0], pairs[:, 1]
        split, ends, pairs = self._looked_up(texts)
        first = split.offsets.to_numpy()
        lengths = pc.utf8_length(split.values).to_numpy() + 1
        word_start = np.cumsum(lengths) - lengths
        text_start = np.append(word_start, 0)[first[:-1]] if len(first) > 1 else word_start[:0]
        word_start = word_start - np.repeat(text_start, np.diff(first))
        return ends[first], pairs[:, 0], pairs[:, 1] + np.repeat(word_start, np.diff(ends))

    def ids(self, text: str) -> np.ndarray:
        return self.token_ids(pa.array([text]))[1]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of arrays of little-endian 32-bit ids, special tokens included."""
        ids = ids.cast(pa.large_binary())
        arrays = [np.frombuffer(i.as_py() or b"", dtype="<u4") for i in ids]
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch([a.tolist() for a in arrays], skip_special_tokens=False), pa.large_string())
        return pa.array([" ".join(map(self.strings.__getitem__, a.tolist())) for a in arrays], pa.large_string())

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """Text and ids of two neighbouring pieces as one."""
        (before, first), (after, last) = left, right
        reach = WINDOW_CHARS
        while True:
            window = self.ids(before[-reach:] + after[:reach])
            # Token starts in bytes from the cut, which both encodings share.
            starts = self._starts(window) - self.bytes_of[self.ids(before[-reach:])].sum()
            tail, head = first[-4 * reach:], last[:4 * reach]
            keep = self._agreed(tail, self._starts(tail) - self.bytes_of[tail].sum(), window, starts, -1)
            resume = self._agreed(head, self._starts(head), window, starts, 0)
            if reach >= len(before):
                keep = (-len(tail), 0)
            if reach >= len(after):
                resume = (len(head), len(window))
            if keep and resume:
                kept = first[:len(first) - len(tail) + keep[0]] if keep[0] >= 0 else first[:0]
                return before + after, np.concatenate([kept, window[keep[1]:resume[1]], last[resume[0]:]])
            reach *= 4

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.bytes_of[ids]
        return np.cumsum(sizes) - sizes

    @staticmethod
    def _agreed(side, side_starts, window, window_starts, pick) -> tuple[int, int] | None:
        """Places in ``side`` and ``window`` of the shared token nearest to the cut."""
        _, a, b = np.intersect1d(side_starts, window_starts, return_indices=True)
        inside = (window_starts[b] < 0) if pick else (window_starts[b] >= 0)
        same = np.flatnonzero((side[a] == window[b]) & inside)
        return (int(a[same[pick]]), int(b[same[pick]])) if len(same) else None

    def concatenate(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Ids of consecutive pieces, joined pair by pair up a tree."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0][1]


def cut(text: str, size: int) -> list[str]:
    """``text`` in pieces of about ``size`` characters, none of which begins
    with a character that could merge with the one before it."""
    places, at = [0], size
    while at < len(text):
        if category(text[at])[0] == "M" or "ᅠ" <= text[at] <= "ᇿ":
            at += 1
        else:
            places.append(at)
            at += size
    return [text[a:b] for a, b in zip(places, [*places[1:], len(text)])]


@lru_cache(maxsize=2)
def encoder(config: str) -> Encoder:
    """One encoder per tokenizer and Python worker."""
    return Encoder(config)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of up to ``ROWS`` rows and about ``SLICE_BYTES`` bytes of
    text and binary data, so that memory does not depend on how long texts are."""
    size = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    place = np.cumsum(size) // SLICE_BYTES + np.arange(batch.num_rows) // ROWS
    borders = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    for a, b in zip(borders, borders[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def add_column(df: DataFrame, name: str, kind: str, work) -> DataFrame:
    """``df`` with a column worked out from Arrow batches, a slice at a time."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, work(part)], [*part.schema.names, name])

    return df.mapInArrow(apply, T.StructType([*df.schema.fields, T.StructField(name, T._parse_datatype_string(kind))]))


def _packed(found: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    ends, ids = found
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1,
        [None, pa.py_buffer((ends.astype(np.int64) * 4).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]).cast(pa.binary())


def encode(docs: DataFrame, config: str, text: str = "text", ids: str = "ids",
           piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``docs`` with the column ``ids``: token ids as little-endian 32-bit integers.

    Null and empty texts have no ids. Texts over ``piece_chars`` characters are
    encoded in pieces, each distinct text once, and joined again; repeated rows
    keep their number. Tokenizers that keep white space encode every text whole.
    """
    def whole(df: DataFrame) -> DataFrame:
        return add_column(df, ids, "binary", lambda b: _packed(encoder(config).token_ids(b.column(text))))

    if not encoder(config).drops_space:
        return whole(docs)
    is_long = F.length(text_or_empty(text)) > piece_chars
    long = docs.where(is_long).withColumn("_text_key", F.sha2(text, 256))

    def pieces(batches):
        for batch in batches:
            for key, body in zip(batch.column(0), batch.column(1)):
                parts = cut(body.as_py(), piece_chars)
                yield pa.RecordBatch.from_pydict({"_text_key": [key.as_py()] * len(parts),
                                                  "_piece": list(range(len(parts))), "_part": parts})

    def joined(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["_piece"])
        whole_ids = encoder(config).concatenate([(r["_part"], np.frombuffer(r["_ids"], "<u4")) for r in rows])
        return pa.table({"_text_key": [rows[0]["_text_key"]], ids: pa.array([whole_ids.astype("<u4").tobytes()], pa.binary())})

    parts = (long.select("_text_key", F.col(text).alias("_text")).dropDuplicates(["_text_key"])
             .mapInArrow(pieces, "_text_key string, _piece bigint, _part string")
             .repartition("_text_key", "_piece"))
    parts = add_column(parts, "_ids", "binary", lambda b: _packed(encoder(config).token_ids(b.column("_part"))))
    by_text = parts.groupBy("_text_key").applyInArrow(joined, f"_text_key string, {ids} binary")
    return whole(docs.where(~is_long)).unionByName(long.join(by_text, "_text_key").drop("_text_key"))


def decode(df: DataFrame, config: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text``: the decoded ids, special tokens included."""
    return add_column(df, text, "string", lambda b: encoder(config).decode(b.column(ids)).cast(pa.string()))
