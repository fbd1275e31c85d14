"""Merging ratings, reading odd rating lines, and categories unseen in fitting."""

from __future__ import annotations

import datetime

from framelearn.plans import incidents


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_unseen_category_decodes_to_unknown(spark, tmp_path):
    early, late = datetime.datetime(2016, 1, 1), datetime.datetime(2017, 6, 1)
    spark.createDataFrame([(1, early, "THEFT"), (2, early, "THEFT"), (3, early, "FRAUD"), (4, late, "NEW KIND"), (5, late, None)],
                          "incident_id bigint, reported_at timestamp_ntz, category string").write.parquet(f"{tmp_path}/incident_reports.parquet")
    rows = {r.incident_id: (r.label_index, r.decoded) for r in incidents.incident_category_decode(spark, str(tmp_path)).collect()}
    assert rows == {1: (0.0, "THEFT"), 2: (0.0, "THEFT"), 3: (1.0, "FRAUD"), 4: (2.0, "__unknown"), 5: (2.0, "__unknown")}
