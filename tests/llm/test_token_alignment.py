"""Token alignment against a plain merge of the two libraries' tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from framelearn.llm import encoding, token_alignment


@pytest.fixture(scope="module")
def files():
    return encoding.read_tokenizer("byte_bpe_50k.tiktoken"), token_alignment.read_model("piece_bpe_32k.model")


@pytest.fixture
def texts():
    rng = random.Random(4)
    letters = "ab1'! \n\r\t\xa0éß中가😀́"
    odd = [None, "", " ", "  two  spaces ", "a▁b", "<s> <|endoftext|> </s>", "x" * 3000, "line\r\n  next\n\n end ", "the same words", "the same words"]
    return odd + ["".join(rng.choices(letters, k=60)) for _ in range(40)]


def _plain(texts, aligner):
    """Both libraries encode whole texts; tokens are taken from the side that lies behind."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    first_bytes, second_bytes = aligner.first_bytes.to_pylist(), aligner.second_bytes.to_pylist()
    rows, documents = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [b"".join(known[i] for i in ids) for ids, known in ((a, first_bytes), (b, second_bytes))]
        if not text or spelled != [f" {text}".encode()] * 2:
            rows.append(((0, 0, 0), "", Counter()))
            continue
        groups, x, y, ends = [], [], [], [0, 0]
        a_left, b_left = list(a), list(b)
        while a_left or b_left:
            if b_left and (ends[0] > ends[1] or not a_left):
                y.append(b_left.pop(0))
                ends[1] += len(second_bytes[y[-1]])
            else:
                x.append(a_left.pop(0))
                ends[0] += len(first_bytes[x[-1]])
            if ends[0] == ends[1]:
                groups.append((x, y))
                x, y = [], []
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        documents.update(links.keys())
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append(((len(a), len(b), len(groups)), sha256(written.encode()).hexdigest(), links))
    highest = Counter()
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    return {k: (*sizes, sum(links.values()), sum(n for p, n in links.items() if documents[p] == highest[p[0]]),
                sum(n * documents[p] for p, n in links.items()), digest) for k, (sizes, digest, links) in enumerate(rows)}


@pytest.mark.parametrize("slice_pairs", [1 << 20, 300])
def test_equals_the_plain_version(spark, texts, files, slice_pairs):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, pairs string").repartition(4)
    found = token_alignment.align(docs, *files, slice_pairs=slice_pairs)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _plain(texts, token_alignment.Aligner(*files))


def test_texts_are_cut_at_words(files):
    words, first = token_alignment.Aligner(*files).split(pa.array(["one  two\n three", None]))
    assert words.to_pylist() == [" one", "  two\n three", " "] and first.tolist() == [0, 2, 3]


def test_empty_table(spark, files):
    assert token_alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []
