"""Continuous scoring: restarts, incomplete readings, and the saved model's own scores."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import PipelineModel

from framelearn.operators import models
from framelearn.plans import tumour
from framelearn.streaming import tumour_scoring


def test_every_reading_is_scored_or_set_aside_once(spark, sf001, tmp_path):
    complete = tumour.load_complete(spark, sf001)
    fitted = tumour.logistic_pipeline().fit(complete)
    folder = str(tmp_path / "models")
    models.save_version(spark, fitted, folder)
    readings = [",".join(str(v) for v in row[:-1]) for row in complete.limit(40).collect()]
    damaged = [f"{i},5,1,1,1,2,?,3,1,1" for i in range(3)] + ["x,1,1,1,1,1,1,1,1,1"]  # made up for the test
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    batches = [readings[:15] + damaged[:2], readings[15:] + readings[:3], damaged[2:]]
    for number, lines in enumerate(batches):
        (landing / str(number)).mkdir(parents=True)
        (landing / str(number) / "readings.csv").write_text("\n".join(lines) + "\n")
        tumour_scoring.score_folder(spark, str(landing), out, folder)  # stops after each batch, then goes on
    tumour_scoring.score_folder(spark, str(landing), out, folder)
    scored, aside = (spark.read.parquet(f"{out}/{name}").collect() for name in ("scored", "quarantine"))
    assert Counter(",".join(map(str, r[:10])) for r in scored) == Counter(readings + readings[:3])
    assert sorted(r.scn or 0 for r in aside) == [0, 0, 1, 2]
    batch = tumour_scoring.score(PipelineModel.load(models.newest_version(spark, folder)), complete.drop("class"))
    assert {tuple(r) for r in scored} <= {tuple(r) for r in batch.collect()}
    assert all(r.prediction == float(r.probability_1 > 0.5) for r in scored) and {r.prediction for r in scored} == {0.0, 1.0}
