"""Text operators on literal fixtures, and hashed buckets against a
standalone MurmurHash3."""

from __future__ import annotations

from pyspark.sql import functions as F

from framelearn.operators import text as tx
from framelearn.plans import incidents

# Made-up descriptions: single spaces, a double space, commas only.
SENTENCES = ["Theft from parked car", "LOST  wallet at station", "assault,battery,arrest"]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86_32, as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_token_counts(spark):
    df = spark.createDataFrame([(s,) for s in SENTENCES], "sentence string")
    ws = tx.whitespace_tokens(df, "sentence", "t").select(F.size("t")).collect()
    rx = tx.regex_tokens(df, "sentence", "t").select(F.size("t")).collect()
    assert [r[0] for r in ws] == [4, 5, 1]
    assert [r[0] for r in rx] == [4, 4, 3]


def test_whitespace_edge_cases(spark):
    df = spark.createDataFrame([("",), ("  a\tB  ",), ("x\n\ny",)], "s string")
    got = [r[0] for r in tx.whitespace_tokens(df, "s", "t").select("t").collect()]
    assert got == [[""], ["", "", "a", "b"], ["x", "", "y"]]


def test_regex_ascii_rule(spark):
    df = spark.createDataFrame([("Café &amp; 학교 http://a.b/c_d",)], "s string")
    got = tx.regex_tokens(df, "s", "t").first()["t"]
    assert got == ["caf", "amp", "http", "a", "b", "c_d"]


def test_stop_words_replace_default_list(spark):
    df = spark.createDataFrame([(["밤에", "차량", "도난"],), (["지갑", "낮에", "분실"],)], "w array<string>")
    out = tx.remove_stop_words(df, "w", "f", ["밤에", "낮에"]).select("f").collect()
    assert [r[0] for r in out] == [["차량", "도난"], ["지갑", "분실"]]
    keep = spark.createDataFrame([(["The", "a", "RT", "x"],)], "w array<string>")
    assert tx.remove_stop_words(keep, "w", "f", incidents.STOP_WORDS).first()["f"] == ["a", "x"]


def test_trigrams(spark):
    df = spark.createDataFrame([(["w", "x", "y", "z"],), ([],), (["a", "b"],)], "w array<string>")
    out = [r[0] for r in tx.ngrams(df, "w", "g", 3).select("g").collect()]
    assert out == [["w x y", "x y z"], [], []]


def test_hashed_buckets_match_murmur3(spark, sf01):
    tf = incidents.incident_hashed_tf(spark, sf01)
    filtered = incidents.incident_stopword_filter(spark, sf01)
    for (tf_row, f_row) in zip(tf.orderBy("incident_id", "descript").limit(200).collect(),
                               filtered.orderBy("incident_id", "descript").limit(200).collect()):
        expected = [0.0] * 20
        for term in f_row["filtered"]:
            expected[murmur3_32(term.encode("utf-8")) % 20] += 1.0
        assert tf_row["tf"] == expected


def test_idf_weights(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a"],), (["a", "c"],)], "w array<string>")
    tf = tx.hashed_counts(df, "w", "tf", 1 << 10)
    out = tx.idf_weight(tf, "tf", "idf").select(tx.as_array("idf")).collect()
    import math
    weights = sorted({round(v, 9) for r in out for v in r[0] if v})
    assert weights == [round(math.log(4 / 2), 9)]


def test_vocabulary_and_term_counts(spark):
    # Made-up token lists: "x" in 5 rows, "y" in 4, "z" in 5 rows with more occurrences.
    rows = [["x", "z", "z"], ["x", "z"], ["x", "z", "y"], ["x", "z", "y"], ["x", "z", "y", "y"], []]
    df = spark.createDataFrame([(r,) for r in rows], "filtered array<string>")
    vocab = tx.build_vocabulary(df, "filtered", 10, 5).collect()
    assert [(r["term"], r["term_index"], r["doc_freq"], r["total_count"]) for r in vocab] == [
        ("z", 0, 5, 6), ("x", 1, 5, 5)]
    counted = tx.with_sparse_term_counts(df, "filtered", ["z", "x"]).collect()
    assert [(r["indices"], r["values"]) for r in counted][0] == ([0, 1], [2.0, 1.0])
    assert [(r["indices"], r["values"]) for r in counted][-1] == ([], [])
    none = tx.with_sparse_term_counts(df, "filtered", []).first()
    assert (none["indices"], none["values"]) == ([], [])


def test_word_vectors_repeatable_and_means(spark):
    import numpy as np
    # Made-up sentences, case kept and split at white space.
    sentences = ["bike stolen near the station", "Car window broken near park", "wallet lost in the park", "bike lost"]
    df = spark.createDataFrame([(s.split(" "),) for s in sentences], "words array<string>")
    first = tx.word2vec(df, "words", size=3, seed=42)
    again = tx.word2vec(df.repartition(3), "words", size=3, seed=42)
    vec = {r["word"]: np.array(r["vector"]) for r in first.getVectors().collect()}
    assert set(vec) == {w for s in sentences for w in s.split()}
    assert all(np.allclose(vec[r["word"]], r["vector"]) for r in again.getVectors().collect())
    for row in first.transform(df).select("words", tx.as_array("mean_vector").alias("m")).collect():
        want = sum(vec[w] for w in row["words"]) / len(row["words"])
        assert np.allclose(row["m"], want)
    synonyms = [w for w, _ in first.findSynonymsArray("bike", 2)]
    assert len(synonyms) == 2 and "bike" not in synonyms
