"""Daily incident counts across restarts and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from framelearn.plans import incidents
from framelearn.streaming import incident_counts
from tests.compare import assert_same


def test_any_batching_gives_the_counts_of_one_batch(spark, sf001, tmp_path):
    rows = incidents.load(spark, sf001)
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    batch = F.pmod(F.xxhash64("address", "descript"), F.lit(3))
    totals = []
    for number in (2, 0, 1, 0):  # late and out of order; the last one lands again
        rows.where(batch == number).write.mode("append").parquet(f"{landing}/{number}")
        counts = incident_counts.count_folder(spark, landing, out)  # stops after each batch, then goes on
        totals.append(counts.agg(F.sum("n_offences")).first()[0])
    assert totals[0] < totals[1] < totals[2] == totals[3] == rows.distinct().count()
    assert_same(counts, sf001, ["incident_reports"], incident_counts.INCIDENT_DAILY_COUNTS)
