"""Tumour cell readings: typing, profiling, splitting, classifiers and scoring.

The input table ``tumour_samples`` holds one row per reading: a sample code
``scn`` (not a key), nine measurements from 1 to 10 (``bn`` arrives as text
with ``?`` for missing) and ``class`` (2 benign, 4 malignant). Every model is
trained on complete rows only, and held-out rows never reach a fit.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, RFormula, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelearn.operators import metrics, models, profile, sampling
from framelearn.operators.batches import map_batches
from framelearn.operators.tuning import add_fold_column, best_index, grid
from framelearn.plans.common import JobResult
from framelearn.session import ensure_checkpoint_dir, job_dir
from framelearn.sources.delimited import apply_schema
from framelearn.sources.tables import complete_condition, read_table, table_version

TABLE = "tumour_samples"
MEASUREMENTS = ["ct", "ucs", "ucs2", "ma", "secz", "bn", "bc", "nn", "mit"]
SCHEMA = T.StructType(
    [T.StructField("scn", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in MEASUREMENTS]
    + [T.StructField("class", T.IntegerType())]
)
SEED = 1234
CV_GRID = {"max_iter": [5, 10, 20], "reg_param": [0.1, 0.3, 0.5], "elastic_net": [0.7, 0.8, 0.9]}


# ---------------------------------------------------------------- loading

def typed_rows(df: DataFrame) -> DataFrame:
    """Declared types without inference; unparsable cells become null."""
    return apply_schema(df, SCHEMA)


def complete_rows(typed: DataFrame) -> DataFrame:
    return typed.where(complete_condition(typed))


def load_typed(spark: SparkSession, input_dir: str) -> DataFrame:
    return typed_rows(read_table(spark, input_dir, TABLE))


def load_complete(spark: SparkSession, input_dir: str) -> DataFrame:
    return complete_rows(load_typed(spark, input_dir))


def tumour_typed_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings with declared column types; '?' and other bad cells become null."""
    return load_typed(spark, input_dir)


def tumour_complete_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed readings with a value in every column."""
    return load_complete(spark, input_dir)


# ---------------------------------------------------------------- recoding

def class_index(col: str = "class"):
    """0.0 for benign (class 2) and 1.0 for any other class value."""
    return F.when(F.col(col) == 2, F.lit(0.0)).otherwise(F.lit(1.0))


def recode_class(complete: DataFrame) -> DataFrame:
    return complete.select(*MEASUREMENTS, "class", class_index().alias("class_index"))


def tumour_class_recode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Complete readings without ``scn``, plus a 0/1 ``class_index``."""
    return recode_class(load_complete(spark, input_dir))


RECODED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in MEASUREMENTS]
    + [T.StructField("class_index", T.DoubleType())]
)


def _recode_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf[MEASUREMENTS].copy()
    out["class_index"] = (pdf["class"] != 2).astype("float64")
    return out


def recode_on_executors(complete: DataFrame) -> DataFrame:
    """The class recode as a user function applied to Arrow batches on the
    executors, with the output schema declared up front."""
    return map_batches(complete.select(*MEASUREMENTS, "class"), _recode_batch, RECODED_SCHEMA)


# ---------------------------------------------------------------- profiling

def tumour_column_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every typed column."""
    typed = load_typed(spark, input_dir)
    return profile.describe_columns(typed, typed.columns, total_row=True)


def tumour_class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per class before and after dropping incomplete rows, in one pass."""
    typed = load_typed(spark, input_dir)
    return typed.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(complete_condition(typed)).alias("n_complete"),
    )


def tumour_feature_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clump thickness in left-closed bins of width 0.5."""
    return profile.histogram(load_typed(spark, input_dir), "ct", 0.5)


# ---------------------------------------------------------------- splitting and formula

def split_parts(complete: DataFrame, seed: int = SEED) -> DataFrame:
    """70/30 within each class, exact to one row per class, repeatable."""
    return sampling.assign_stratified_part(complete, [0.7, 0.3], "class", seed)


def tumour_stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    return split_parts(load_complete(spark, input_dir))


def tumour_stratified_split_nway(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train, validation and test parts of 60, 20 and 20% within each class."""
    return sampling.assign_stratified_part(load_complete(spark, input_dir), [0.6, 0.2, 0.2], "class", SEED,
                                           names=["train", "validation", "test"])


def tumour_formula_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label and features by the formula ``class ~ . - scn``."""
    complete = load_complete(spark, input_dir)
    formula = RFormula(formula="class ~ . - scn", featuresCol="features", labelCol="label")
    out = formula.fit(complete).transform(complete)
    return out.select("scn", F.col("label").cast("double").alias("label"),
                      vector_to_array("features").alias("features"))


# ---------------------------------------------------------------- models

def _feature_pipeline_stages():
    return [models.assembler(MEASUREMENTS),
            StringIndexer(inputCol="class", outputCol="label", stringOrderType="frequencyDesc")]


def logistic_pipeline(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> Pipeline:
    """Assemble the nine measurements, index class (2 to 0, 4 to 1), fit logistic regression."""
    return Pipeline(stages=_feature_pipeline_stages() + [models.logistic(max_iter, reg, elastic_net)])


def run_logistic_classification(spark: SparkSession, input_dir: str) -> JobResult:
    """Fit on a repeatable 70%, then compute every held-out metric once: the
    confusion counts in one aggregation and the two exact curve areas."""
    complete = load_complete(spark, input_dir)
    parts = sampling.assign_random_part(complete, [0.7, 0.3], SEED)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    model = logistic_pipeline().fit(train)
    scored = (model.transform(test)
              .withColumn("probability_1", models.probability_of(1))
              .select("label", "prediction", "probability_1").persist())
    rates = metrics.binary_rates(metrics.confusion_counts(scored, positive=0.0)).first().asDict()
    rates["area_under_roc"] = metrics.area_under_curve(scored, "probability_1", metric="areaUnderROC")
    rates["area_under_pr"] = metrics.area_under_curve(scored, "probability_1", metric="areaUnderPR")
    scored.unpersist()
    table = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rates.items()],
                                  "metric string, value double")
    lr = models.find_stage(model, LogisticRegressionModel)
    return JobResult(table, {"coefficients": list(lr.coefficients), "intercept": lr.intercept})


def tumour_logistic_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Elastic-net logistic model on 70% of complete rows; held-out metrics."""
    return run_logistic_classification(spark, input_dir).table


def _score_columns(scored: DataFrame, keep: list[str]) -> DataFrame:
    return scored.select(*keep, models.probability_of(1).alias("probability_1"),
                         F.col("prediction").cast("double").alias("prediction"))


# Folders of models saved by this application, so the scoring and report jobs
# read back what an earlier job saved instead of refitting it. Once the input
# table changes, its models are no longer found.
_SAVED: dict[tuple[str, str, int, str], str] = {}


def _saved_key(spark: SparkSession, input_dir: str, kind: str) -> tuple[str, str, int, str]:
    return spark.sparkContext.applicationId, input_dir, table_version(spark, input_dir, TABLE), kind


def saved_model_dir(spark: SparkSession, input_dir: str, kind: str) -> str | None:
    return _SAVED.get(_saved_key(spark, input_dir, kind))


def checkpointed_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stratified split written once to the shared checkpoint folder.

    Fitting and scoring both read it, so its shuffles and window run once,
    and a lost executor re-reads the files instead of recomputing the split.
    """
    ensure_checkpoint_dir(spark)
    return split_parts(load_complete(spark, input_dir)).checkpoint(eager=True)


def run_model_train_save(spark: SparkSession, input_dir: str,
                         model_dir: str | None = None, pipeline_dir: str | None = None) -> JobResult:
    """Saves below the given folders, each time anew; the reports name the
    folders of this save."""
    parts = checkpointed_parts(spark, input_dir)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    pipeline = logistic_pipeline()
    model = pipeline.fit(train)
    base = job_dir(spark, "tumour", fresh=True) if model_dir is None or pipeline_dir is None else None
    model_dir = models.save_version(spark, model, model_dir or f"{base}/pipeline_model")
    pipeline_dir = models.save_version(spark, pipeline, pipeline_dir or f"{base}/pipeline_definition")
    _SAVED[_saved_key(spark, input_dir, "pipeline_model")] = model_dir
    _SAVED[_saved_key(spark, input_dir, "pipeline_definition")] = pipeline_dir
    scored = _score_columns(model.transform(test), ["scn", "class", "label"])
    return JobResult(scored, {"model_dir": model_dir, "pipeline_dir": pipeline_dir})


def tumour_model_train_save(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit on a stratified 70%, save model and definition, score the 30%."""
    return run_model_train_save(spark, input_dir).table


def batch_score(model_dir: str, rows: DataFrame) -> DataFrame:
    """Score rows without a class column with a saved pipeline.

    The fitted label indexer skips itself when its input column is absent.
    """
    model = PipelineModel.load(model_dir)
    return _score_columns(model.transform(rows), ["scn", *MEASUREMENTS])


def run_batch_scoring(spark: SparkSession, input_dir: str, model_dir: str | None = None,
                      fraction: float = 0.2, seed: int = SEED) -> JobResult:
    model_dir = models.newest_version(spark, model_dir) if model_dir else saved_model_dir(spark, input_dir, "pipeline_model")
    if model_dir is None:
        model_dir = run_model_train_save(spark, input_dir).reports["model_dir"]
    complete = load_complete(spark, input_dir)
    sample = sampling.sample_rows(complete, fraction, seed).drop("class")
    return JobResult(batch_score(model_dir, sample), {"model_dir": model_dir})


def tumour_batch_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score a repeatable 20% sample of complete rows with the saved pipeline."""
    return run_batch_scoring(spark, input_dir).table


def run_out_of_fold_scores(spark: SparkSession, input_dir: str, pipeline_dir: str | None = None,
                           folds: int = 3) -> JobResult:
    """Fit the saved pipeline definition once per fold, on the other folds.

    All readings of a sample code share a fold, so no model scores a sample it
    was fitted on. The probability is that of class 4, whatever its index in
    a fold's model; it is 0 when the other folds have no such reading.
    """
    pipeline_dir = (models.newest_version(spark, pipeline_dir) if pipeline_dir
                    else saved_model_dir(spark, input_dir, "pipeline_definition"))
    if pipeline_dir is None:
        pipeline_dir = run_model_train_save(spark, input_dir).reports["pipeline_dir"]
    definition = Pipeline.load(pipeline_dir)
    ensure_checkpoint_dir(spark)
    rows = add_fold_column(load_complete(spark, input_dir), folds, SEED, key=["scn"]).checkpoint(eager=True)
    scored = []
    for fold in range(folds):
        model = definition.fit(rows.where(F.col("fold") != fold))
        labels = models.find_stage(model, StringIndexerModel).labels
        malignant = models.probability_of(labels.index("4")) if "4" in labels else F.lit(0.0)
        # Without a class column the label indexer skips itself, so a class
        # that the other folds lack does no harm.
        unseen = rows.where(F.col("fold") == fold).withColumnRenamed("class", "actual")
        scored.append(model.transform(unseen).select(
            "scn", *MEASUREMENTS, F.col("actual").alias("class"), "fold", malignant.alias("probability_1")))
    table = reduce(DataFrame.unionByName, scored).withColumn(
        "prediction", F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0))
    return JobResult(table, {"pipeline_dir": pipeline_dir})


def tumour_out_of_fold_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """A score for every complete reading from a model that never saw its sample."""
    return run_out_of_fold_scores(spark, input_dir).table


def run_cv_tuning(spark: SparkSession, input_dir: str, model_dir: str | None = None,
                  parallelism: int = 2, settings: dict | None = None) -> JobResult:
    """Feature stages are fitted once on the training part; the cross-validator
    is the pipeline's last stage and refits only the logistic model per fold."""
    parts = checkpointed_parts(spark, input_dir)
    train = add_fold_column(parts.where(F.col("part") == "train").drop("part"), 3, SEED,
                            fold_col="fold")
    test = parts.where(F.col("part") == "test").drop("part")
    lr = models.logistic()
    axes = settings or CV_GRID
    maps = grid((lr.maxIter, axes["max_iter"]), (lr.regParam, axes["reg_param"]),
                (lr.elasticNetParam, axes["elastic_net"]))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=maps, evaluator=evaluator,
                        numFolds=3, foldCol="fold", parallelism=parallelism, seed=SEED)
    model = Pipeline(stages=_feature_pipeline_stages() + [cv]).fit(train)
    tuned = models.find_stage(model, CrossValidatorModel)
    scores = [float(m) for m in tuned.avgMetrics]
    best = best_index(scores, larger_is_better=True)
    model_dir = models.save_version(
        spark, model, model_dir or f"{job_dir(spark, 'tumour', fresh=True)}/tuned_model")
    if settings is None:
        _SAVED[_saved_key(spark, input_dir, "tuned_model")] = model_dir
    rows = [(int(m[lr.maxIter]), float(m[lr.regParam]), float(m[lr.elasticNetParam]),
             scores[i], i == best) for i, m in enumerate(maps)]
    schema = ("max_iter int, reg_param double, elastic_net double, "
              "mean_area_under_roc double, is_best boolean")
    table = spark.createDataFrame(rows, schema)
    confusion = metrics.confusion_counts(model.transform(test), positive=0.0)
    return JobResult(table, {"model_dir": model_dir, "test_confusion": confusion})


def tumour_cv_tuning(spark: SparkSession, input_dir: str) -> DataFrame:
    """27 logistic settings scored by 3-fold ROC area; winner refitted and saved."""
    return run_cv_tuning(spark, input_dir).table


def tuned_model_report(model_dir: str, spark: SparkSession) -> DataFrame:
    """Coefficients, intercept and winning settings of a saved tuned model."""
    lr = models.find_stage(PipelineModel.load(model_dir), LogisticRegressionModel)
    rows = [("intercept", float(lr.intercept))]
    rows += [(f"coefficient:{name}", float(v)) for name, v in zip(MEASUREMENTS, lr.coefficients)]
    rows += [("max_iter", float(lr.getMaxIter())), ("reg_param", float(lr.getRegParam())),
             ("elastic_net", float(lr.getElasticNetParam()))]
    return spark.createDataFrame(rows, "item string, value double")


def run_tuned_model_report(spark: SparkSession, input_dir: str,
                           model_dir: str | None = None) -> JobResult:
    model_dir = models.newest_version(spark, model_dir) if model_dir else saved_model_dir(spark, input_dir, "tuned_model")
    if model_dir is None:
        model_dir = run_cv_tuning(spark, input_dir).reports["model_dir"]
    return JobResult(tuned_model_report(model_dir, spark), {"model_dir": model_dir})


def tumour_tuned_model_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_tuned_model_report(spark, input_dir).table


def run_svm_classification(spark: SparkSession, input_dir: str) -> JobResult:
    complete = load_complete(spark, input_dir)
    recoded = recode_on_executors(complete)
    parts = sampling.assign_random_part(recoded, [7, 3], 2)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    pipeline = Pipeline(stages=[models.assembler(MEASUREMENTS),
                                models.linear_svm(max_iter=100, reg=0.0, labelCol="class_index")])
    model = pipeline.fit(train)
    scored = model.transform(test)
    table = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("class_index")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"),
                                          F.col("n_test").cast("double")))
    return JobResult(table)


def tumour_svm_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Linear SVM of the 0/1 class index; held-out accuracy."""
    return run_svm_classification(spark, input_dir).table


def run_forest_classification(spark: SparkSession, input_dir: str) -> JobResult:
    complete = load_complete(spark, input_dir)
    parts = sampling.assign_random_part(complete, [0.7, 0.3], SEED)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    indexer = StringIndexer(inputCol="class", outputCol="label").fit(train)
    forest = models.random_forest(num_trees=20, max_depth=5, seed=SEED)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label",
                           labels=indexer.labels)
    model = Pipeline(stages=[models.assembler(MEASUREMENTS), indexer, forest, decode]).fit(train)
    scored = model.transform(test).select(
        "class", F.col("predicted_label").cast("int").alias("predicted_class"))
    return JobResult(profile.contingency_table(scored, "class", "predicted_class"))


def tumour_forest_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Random forest of class on 70%; held-out actual-by-predicted counts."""
    return run_forest_classification(spark, input_dir).table


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table registered under its own name; the
# tests compare the jobs above with them.

_NOT_NULL_ALL = " AND ".join(f"{c} IS NOT NULL" for c in ["scn", *MEASUREMENTS, "class"])

TUMOUR_TYPED_ROWS = """
SELECT scn, ct, ucs, ucs2, ma, secz,
       CASE WHEN regexp_full_match(trim(bn), '[+-]?[0-9]+') THEN TRY_CAST(trim(bn) AS INTEGER) END AS bn,
       bc, nn, mit, class
FROM tumour_samples
"""

TUMOUR_COMPLETE_ROWS = f"SELECT * FROM ({TUMOUR_TYPED_ROWS}) WHERE {_NOT_NULL_ALL}"

TUMOUR_CLASS_RECODE = f"""
SELECT ct, ucs, ucs2, ma, secz, bn, bc, nn, mit, class,
       CAST(CASE WHEN class = 2 THEN 0.0 ELSE 1.0 END AS DOUBLE) AS class_index
FROM ({TUMOUR_COMPLETE_ROWS})
"""


def _summary_sql(source: str, columns: list[str], total_row: bool) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM ({source})"
        for c in columns
    ]
    if total_row:
        parts.append("SELECT '*' AS column_name, count(*) AS n, CAST(NULL AS DOUBLE) AS mean, "
                     "CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, "
                     f"CAST(NULL AS DOUBLE) AS max FROM ({source})")
    return "\nUNION ALL\n".join(parts)


TUMOUR_COLUMN_SUMMARY = _summary_sql(TUMOUR_TYPED_ROWS, ["scn", *MEASUREMENTS, "class"], True)

TUMOUR_CLASS_BALANCE = f"""
SELECT class, count(*) AS n_all, count(*) FILTER (WHERE {_NOT_NULL_ALL}) AS n_complete
FROM ({TUMOUR_TYPED_ROWS}) GROUP BY class
"""

TUMOUR_CT_HISTOGRAM = f"""
SELECT CAST(floor(CAST(ct AS DOUBLE) / 0.5) * 0.5 AS DOUBLE) AS bin_start,
       CAST(floor(CAST(ct AS DOUBLE) / 0.5) * 0.5 + 0.5 AS DOUBLE) AS bin_end,
       count(*) AS n
FROM ({TUMOUR_TYPED_ROWS}) GROUP BY 1, 2
"""

TUMOUR_FORMULA_FEATURES = f"""
SELECT scn, CAST(class AS DOUBLE) AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in MEASUREMENTS)}] AS features
FROM ({TUMOUR_COMPLETE_ROWS})
"""
