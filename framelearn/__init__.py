"""framelearn: DataFrame-in, DataFrame-out machine learning jobs on Spark.

The package loads raw tables (typed CSV, LIBSVM lines, per-movie rating files,
gzipped IDX image files), profiles and cleans them, splits them repeatably,
builds numeric, categorical and text features, trains and tunes MLlib models,
evaluates them and scores new rows in batch.

Layout:

* ``sources``    readers and writers: typed tables, LIBSVM, rating files, IDX
  files, saved models, the session catalog.
* ``functions``  column expressions: vectors, text, row hashing.
* ``operators``  reusable DataFrame operations: sampling, profiling, features,
  text features, models, metrics, tuning, recommendation.
* ``plans``      the jobs, one function ``job(spark, input_dir)`` per job.
* ``streaming``  Structured Streaming ingestion of rating files.
"""

__version__ = "0.1.0"
