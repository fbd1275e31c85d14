"""Sources on made-up inputs: IDX files, rating-file lines, LIBSVM lines."""

from __future__ import annotations

import gzip
import struct

from pyspark.sql import functions as F

from framelearn.sources import idx, libsvm


def _images(count, rows, cols, magic=2051, cut=0):
    body = bytes((i * 7 + 200) % 256 for i in range(count * rows * cols))
    raw = struct.pack(">iiii", magic, count, rows, cols) + body
    return gzip.compress(raw[: len(raw) - cut] if cut else raw)


def _labels(values, magic=2049):
    return gzip.compress(struct.pack(">ii", magic, len(values)) + bytes(values))


def _files(spark):
    # Made-up IDX files: a good non-square pair, a pair with one label short,
    # a wrong magic, a cut-short image file, an unrelated name and junk bytes.
    rows = [
        ("d/a-images-idx3-ubyte.gz", _images(3, 2, 3)),
        ("d/a-labels-idx1-ubyte.gz", _labels([1, 9, 255])),
        ("d/b-images-idx3-ubyte.gz", _images(2, 2, 2)),
        ("d/b-labels-idx1-ubyte.gz", _labels([4])),
        ("d/c-images-idx3-ubyte.gz", _images(2, 2, 2, magic=2049)),
        ("d/e-images-idx3-ubyte.gz", _images(4, 2, 2, cut=3)),
        ("d/readme.txt", b"hello"),
        ("d/f-labels-idx1-ubyte.gz", b"not gzip at all"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_image_decode(spark):
    out = {(r["dataset"], r["ordinal"]): r for r in idx.decode_images(_files(spark)).collect()}
    assert set(out) == {("d/a", 0), ("d/a", 1), ("d/a", 2), ("d/b", 0), ("d/b", 1)}
    first = out[("d/a", 0)]
    assert (first["n_rows"], first["n_cols"]) == (2, 3)
    assert first["pixels"] == [(i * 7 + 200) % 256 for i in range(6)]
    assert out[("d/a", 1)]["pixels"] == [(i * 7 + 200) % 256 for i in range(6, 12)]


def test_label_decode_unsigned(spark):
    out = sorted((r["dataset"], r["ordinal"], r["label"]) for r in idx.decode_labels(_files(spark)).collect())
    assert out == [("d/a", 0, 1), ("d/a", 1, 9), ("d/a", 2, 255), ("d/b", 0, 4)]


def test_audit_and_pairing(spark):
    audited = {r["path"]: r for r in idx.pairing(idx.audit(_files(spark))).collect()}
    assert audited["d/a-images-idx3-ubyte.gz"]["pairable"] is True
    assert audited["d/b-images-idx3-ubyte.gz"]["usable"] is True
    assert audited["d/b-images-idx3-ubyte.gz"]["pairable"] is False
    assert audited["d/c-images-idx3-ubyte.gz"]["usable"] is False
    assert audited["d/e-images-idx3-ubyte.gz"]["declared_count"] == 4
    assert "truncated" in audited["d/e-images-idx3-ubyte.gz"]["reason"]
    assert audited["d/readme.txt"]["kind"] is None and audited["d/readme.txt"]["pairable"] is False
    assert audited["d/f-labels-idx1-ubyte.gz"]["declared_count"] is None


def test_label_indicator(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (255,)], "label int")
    got = [r[0] for r in df.select(idx.label_indicator(F.col("label"))).collect()]
    assert got[0][0] == 1.0 and sum(got[0]) == 1.0 and got[1][9] == 1.0
    assert got[2] == [0.0] * 10 and got[3] == [0.0] * 10


def test_libsvm_parse(spark):
    rows = [(1, "0 1:2.5 3:1"), (2, "  "), (3, "# note"), (4, "1.0 2:4 "), (5, "1")]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    parsed = libsvm.with_vector_size(libsvm.parse_lines(df, "line", keep=["line_id"]))
    got = {r["line_id"]: (r["label"], r["size"], r["indices"], r["values"]) for r in parsed.collect()}
    assert got == {1: (0.0, 3, [0, 2], [2.5, 1.0]), 4: (1.0, 3, [1], [4.0]), 5: (1.0, 3, [], [])}
    dense = {r["line_id"]: r["dense"] for r in libsvm.with_dense(parsed).collect()}
    assert dense == {1: [2.5, 0.0, 1.0], 4: [0.0, 4.0, 0.0], 5: [0.0, 0.0, 0.0]}


def test_csv_declared_and_inferred(spark, tmp_path):
    from pyspark.sql import types as T
    from framelearn.sources.delimited import read_csv_inferred, read_csv_typed
    # Made-up headerless readings: '?' in one cell must not drop the row.
    (tmp_path / "a.csv").write_text("1000025,5,1,1,?,2\n1002945,5,4,4,10,4\n")
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ["scn", "ct", "ucs", "ucs2", "bn", "class"]])
    rows = read_csv_typed(spark, str(tmp_path / "a.csv"), schema).collect()
    assert [r["bn"] for r in rows] == [None, 10] and [r["class"] for r in rows] == [2, 4]
    (tmp_path / "b.csv").write_text("id,x\n1,?\n2,2.5\n")
    inferred = read_csv_inferred(spark, str(tmp_path / "b.csv"), null_value="?")
    assert dict(inferred.dtypes) == {"id": "int", "x": "double"}
    assert [r["x"] for r in inferred.orderBy("id").collect()] == [None, 2.5]


def test_command_line_run(tmp_path, sf001):
    import os
    import subprocess
    import sys
    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-m", "framelearn", "run", "tumour_class_balance",
                           "--input", sf001, "--output", str(out)], env=env, capture_output=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in (out / "tumour_class_balance" / "table").iterdir())
