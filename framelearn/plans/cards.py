"""Credit-card customers: imputation, scaling, projection and segmentation.

A card vector is the 17 numeric columns after ``cust_id``, in table order, of
a complete row (no null in any column). Columns have very unequal scales and
are clustered unscaled unless a scaler is applied first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from framelearn.operators import features as feat
from framelearn.operators import metrics, models, profile
from framelearn.operators.tuning import add_fold_column, best_index
from framelearn.plans.common import JobResult
from framelearn.sources.tables import no_null_condition, read_table

TABLE = "card_customers"
KEY = "cust_id"


def load(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, TABLE)


def vector_columns(df: DataFrame) -> list[str]:
    """The numeric columns after the key, in table order."""
    return [c for c in df.columns if c != KEY]


def card_vectors(df: DataFrame, output: str = "features") -> DataFrame:
    """Complete rows as ``cust_id`` plus a 17-slot MLlib vector."""
    cols = vector_columns(df)
    complete = df.where(no_null_condition(df))
    return complete.select(KEY, feat.array_to_ml_vector_expr(cols).alias(output))


def load_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    return card_vectors(load(spark, input_dir))


def card_mean_impute(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing minimum payments and credit limits with column means."""
    df = load(spark, input_dir).select(KEY, "credit_limit", "minimum_payments")
    return feat.mean_impute(df, ["credit_limit", "minimum_payments"])


def card_row_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each card vector divided by its L1 norm and by its largest absolute value."""
    vecs = load_vectors(spark, input_dir)
    l1 = feat.normalize(vecs, "features", "l1", 1.0)
    both = feat.normalize(l1, "features", "linf", float("inf"))
    return both.select(KEY, vector_to_array("l1").alias("l1"), vector_to_array("linf").alias("linf"))


def card_standard_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    return feat.standard_scale(load_vectors(spark, input_dir), "features", "scaled", [KEY])


def card_min_max_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    return feat.min_max_scale(load_vectors(spark, input_dir), "features", "scaled", [KEY])


def card_max_abs_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    return feat.max_abs_scale(load_vectors(spark, input_dir), "features", "scaled", [KEY])


def card_pca(spark: SparkSession, input_dir: str) -> DataFrame:
    """Projection on the top three principal components (signs arbitrary)."""
    return feat.pca_project(load_vectors(spark, input_dir), "features", "pc", 3, [KEY])


def _centres(model) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def _centre_frame(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centres)],
                                 "segment int, centre array<double>")


def run_kmeans_segmentation(spark: SparkSession, input_dir: str, k: int = 4, seed: int = 1) -> JobResult:
    vecs = load_vectors(spark, input_dir).persist()
    model = models.kmeans(k=k, seed=seed, max_iter=20).fit(vecs)
    assigned = model.transform(vecs)
    table = assigned.select(KEY, F.col("prediction").cast("int").alias("segment"))
    sizes = profile.group_count(table, ["segment"])
    score = metrics.silhouette(assigned, "features", "prediction")
    vecs.unpersist()
    return JobResult(table, {"segment_sizes": sizes, "training_silhouette": score,
                             "centres": _centre_frame(spark, _centres(model))})


def card_kmeans_segmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """k-means (k=4, seed 1) on raw card vectors: segment per customer."""
    return run_kmeans_segmentation(spark, input_dir).table


def run_choose_k(spark: SparkSession, input_dir: str, ks=range(3, 11), folds: int = 3,
                 seed: int = 1234, parallelism: int = 2) -> JobResult:
    """Cross-validated silhouette for each k; the best k is refitted on all rows.

    Each fold's training part is fitted once per k and its held-out part is
    scored by mean silhouette (squared Euclidean). Ties go to the smaller k.
    The (k, fold) fits are independent and seeded, so up to ``parallelism``
    of them run at once without changing any score.
    """
    vecs = add_fold_column(load_vectors(spark, input_dir), folds, seed, key=[KEY]).persist()
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    ks = list(ks)

    def score(task: tuple[int, int]) -> float:
        k, f = task
        model = models.kmeans(k=k, seed=seed, max_iter=20).fit(vecs.where(F.col("fold") != f))
        return float(evaluator.evaluate(model.transform(vecs.where(F.col("fold") == f))))

    tasks = [(k, f) for k in ks for f in range(folds)]
    pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
    try:
        fold_scores = list(pool.map(inheritable_thread_target(spark)(score), tasks))
    finally:
        pool.shutdown()
    scores = [sum(fold_scores[i * folds:(i + 1) * folds]) / folds for i in range(len(ks))]
    best = best_index(scores, larger_is_better=True)
    final: KMeansModel = models.kmeans(k=ks[best], seed=seed, max_iter=20).fit(vecs)
    vecs.unpersist()
    table = spark.createDataFrame([(k, float(s), i == best) for i, (k, s) in enumerate(zip(ks, scores))],
                                  "k int, mean_silhouette double, is_best boolean")
    return JobResult(table, {"best_k": ks[best], "centres": _centre_frame(spark, _centres(final))})


def card_choose_k(spark: SparkSession, input_dir: str) -> DataFrame:
    """k from 3 to 10 by 3-fold cross-validated silhouette."""
    return run_choose_k(spark, input_dir).table


def run_bisecting_segmentation(spark: SparkSession, input_dir: str, k: int = 2, seed: int = 1) -> JobResult:
    vecs = load_vectors(spark, input_dir).persist()
    model = models.bisecting_kmeans(k=k, seed=seed).fit(vecs)
    vecs.unpersist()
    assigned = model.transform(vecs).select(KEY, vector_to_array("features").alias("x"), "prediction")
    centres = _centres(model)
    table = assigned.select(KEY, F.col("prediction").cast("int").alias("segment"))
    sse = metrics.within_cluster_sse(assigned, centres, "x", "prediction")
    return JobResult(table, {"within_segment_sse": sse, "centres": _centre_frame(spark, centres)})


def card_bisecting_segmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Two segments by bisecting k-means; within-segment squared error reported."""
    return run_bisecting_segmentation(spark, input_dir).table


def run_scaled_segmentation(spark: SparkSession, input_dir: str, k: int = 4, seed: int = 1) -> JobResult:
    """k-means on card vectors divided by each slot's sample deviation.

    Raw card columns differ in scale by orders of magnitude, so unscaled
    distances are dominated by the currency columns; scaling first lets the
    frequencies and counts shape the segments too.
    """
    scaled = (feat.standard_scale(load_vectors(spark, input_dir), "features", "scaled", [KEY])
              .select(KEY, feat.array_to_ml_vector("scaled").alias("features")).persist())
    model = models.kmeans(k=k, seed=seed, max_iter=20).fit(scaled)
    assigned = model.transform(scaled)
    table = assigned.select(KEY, F.col("prediction").cast("int").alias("segment"))
    score = metrics.silhouette(assigned, "features", "prediction")
    scaled.unpersist()
    return JobResult(table, {"segment_sizes": profile.group_count(table, ["segment"]),
                             "training_silhouette": score,
                             "centres": _centre_frame(spark, _centres(model))})


def card_scaled_segmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """k-means (k=4, seed 1) on standard-scaled card vectors: segment per customer."""
    return run_scaled_segmentation(spark, input_dir).table


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table registered under its own name.

# The 17 card-vector columns, in table order.
CARD_COLUMNS = ["balance", "balance_frequency", "purchases", "oneoff_purchases",
                "installments_purchases", "cash_advance", "purchases_frequency",
                "oneoff_purchases_frequency", "purchases_installments_frequency",
                "cash_advance_frequency", "cash_advance_trx", "purchases_trx", "credit_limit",
                "payments", "minimum_payments", "prc_full_payment", "tenure"]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [KEY, *CARD_COLUMNS])
_COMPLETE_ROWS = f"SELECT * FROM card_customers WHERE {_COMPLETE}"

CARD_MEAN_IMPUTE = """
WITH m AS (SELECT avg(CASE WHEN NOT isnan(credit_limit) THEN credit_limit END) AS mc,
                  avg(CASE WHEN NOT isnan(minimum_payments) THEN minimum_payments END) AS mm
           FROM card_customers)
SELECT cust_id,
       CASE WHEN credit_limit IS NULL OR isnan(credit_limit) THEN m.mc ELSE credit_limit END AS credit_limit,
       CASE WHEN minimum_payments IS NULL OR isnan(minimum_payments) THEN m.mm ELSE minimum_payments END
           AS minimum_payments
FROM card_customers CROSS JOIN m
"""

_VECTOR = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in CARD_COLUMNS) + "]"

CARD_ROW_NORMALIZE = f"""
WITH v AS (SELECT cust_id, {_VECTOR} AS x FROM ({_COMPLETE_ROWS})),
n AS (SELECT cust_id, x, list_sum(list_transform(x, lambda e: abs(e))) AS n1,
             list_max(list_transform(x, lambda e: abs(e))) AS ninf FROM v)
SELECT cust_id,
       CASE WHEN n1 = 0 THEN x ELSE list_transform(x, lambda e: e / n1) END AS l1,
       CASE WHEN ninf = 0 THEN x ELSE list_transform(x, lambda e: e / ninf) END AS linf
FROM n
"""


def _scaled_sql(stats: str, expr: str) -> str:
    """``stats`` aggregates per column named ``a_<col>``/``b_<col>``; ``expr``
    formats one slot from ``{c}`` (value), ``{a}`` and ``{b}``."""
    aggs = ", ".join(stats.format(c=c) for c in CARD_COLUMNS)
    slots = ", ".join(expr.format(c=f"CAST({c} AS DOUBLE)", a=f"a_{c}", b=f"b_{c}") for c in CARD_COLUMNS)
    return (f"WITH s AS (SELECT {aggs} FROM ({_COMPLETE_ROWS}))\n"
            f"SELECT cust_id, [{slots}] AS scaled FROM ({_COMPLETE_ROWS}) CROSS JOIN s")


CARD_STANDARD_SCALE = _scaled_sql(
    "coalesce(stddev_samp(CAST({c} AS DOUBLE)), 0.0) AS a_{c}, 0 AS b_{c}",
    "CASE WHEN {a} = 0 THEN 0.0 ELSE {c} / {a} END")

CARD_MIN_MAX_SCALE = _scaled_sql(
    "min(CAST({c} AS DOUBLE)) AS a_{c}, max(CAST({c} AS DOUBLE)) AS b_{c}",
    "CASE WHEN {b} = {a} THEN 0.5 ELSE ({c} - {a}) / ({b} - {a}) END")

CARD_MAX_ABS_SCALE = _scaled_sql(
    "max(abs(CAST({c} AS DOUBLE))) AS a_{c}, 0 AS b_{c}",
    "CASE WHEN {a} = 0 THEN 0.0 ELSE {c} / {a} END")
