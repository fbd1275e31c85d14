"""Import of raw files: types, nulls, rejects, and the command line."""

from __future__ import annotations

import gzip

import pytest

from framelearn import __main__ as command_line
from framelearn.sources import raw_folder


@pytest.fixture
def raw(tmp_path):
    """Made-up files of every source, some of them damaged."""
    files = {
        "tumour_samples/a.csv": "1000025,5,1,1,1,2,1,3,1,1,2\n1002945,5,4,4,5,7,?,3,2,1,2\n",
        "hourly_rentals/a.csv": "instant,station_id,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,"
                                "casual,registered,cnt\n1,7,2011-01-01,1,0,1,0,0,6,0,1,0.24,,0.81,0.0,3,13,16\n",
        "card_customers/a.csv": ",".join(f.split()[0] for f in raw_folder.CSV_SOURCES["card_customers"].split(", ")) + "\nC1" + ",0.5" * 10 + ",1,2" + ",9.5" * 4 + ",12\n",
        "incident_reports/a.csv": "incident_id,reported_at,category,descript,day_of_week,district,resolution,address,x,y\n"
                                  '5,2015-01-02T10:30:00.000000,ARSON,"two\nlines, ""quoted""",Friday,,"",ST, -1.5,2\n',
        "digit_rows/a.csv": "label," + ",".join(f"pixel{i}" for i in range(784)) + "\n7" + ",0" * 784 + "\n",
        "libsvm_lines/a.txt": "1 1:2.5 3:1\n\n# note\n0\n",
    }
    for name, text in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True)
        (tmp_path / "raw" / name).write_text(text)
    idx = tmp_path / "raw" / "idx_files" / "part"
    idx.mkdir(parents=True)
    header = b"".join(n.to_bytes(4, "big") for n in (2051, 2, 1, 2))
    (idx / "train-0-images-idx3-ubyte.gz").write_bytes(gzip.compress(header + bytes([1, 2, 3, 4])))
    (idx / "train-1-images-idx3-ubyte.gz").write_bytes(gzip.compress(header + bytes([1])))
    (idx / "train-0-labels-idx1-ubyte.gz").write_bytes(gzip.compress((2049).to_bytes(4, "big") + (1).to_bytes(4, "big") + bytes([9])))
    return str(tmp_path / "raw")


def test_import_from_the_command_line(spark, raw, tmp_path, monkeypatch):
    out = str(tmp_path / "tables")
    assert command_line.main(["import", "--input", raw, "--output", out]) == 0
    report = {r.source: (r.n_rows, r.n_values, r.n_rejected) for r in spark.read.parquet(f"{out}/import_report").collect()}
    assert report == {
        "tumour_samples": (2, 21, 0), "hourly_rentals": (1, 17, 0), "card_customers": (1, 18, 0), "incident_reports": (1, 9, 0),
        "digit_rows": (1, 785, 0), "libsvm_lines": (2, 8, 2), "idx_images": (2, 10, 1), "idx_labels": (1, 3, 0)}
    incident = spark.read.parquet(f"{out}/incident_reports.parquet").first()
    assert (incident.descript, incident.district, incident.resolution, incident.x) == ('two\nlines, "quoted"', None, "", -1.5)
    assert incident.reported_at.isoformat() == "2015-01-02T10:30:00"
    rejected = {(r.source, r.file, r.line) for r in spark.read.parquet(f"{out}/rejected.parquet").collect()}
    assert rejected == {("libsvm_lines", "a.txt", ""), ("libsvm_lines", "a.txt", "# note"), ("idx_images", "part/train-1-images-idx3-ubyte.gz", None)}
    assert {r.dataset for r in spark.read.parquet(f"{out}/idx_images.parquet").collect()} == {"part/train-0"}
