"""Command line: run one job on a folder of input tables and write its outputs.

    python -m framelearn list
    python -m framelearn run JOB --input IN_DIR --output OUT_DIR [--model-dir DIR]

``IN_DIR`` holds the input tables as ``<name>.parquet``. The job's main table
is written to ``OUT_DIR/<job>/table`` (Parquet); each side report goes to
``OUT_DIR/<job>/<report>`` (Parquet for tables, JSON for values). Saved
models and checkpoints go below ``spark.checkpoint.dir`` when the cluster
names one, else below ``OUT_DIR/_work``.

    python -m framelearn import --input RAW_DIR --output OUT_DIR
    python -m framelearn ingest-ratings --input LANDING_DIR --output OUT_DIR
    python -m framelearn count-incidents --input LANDING_DIR --output OUT_DIR
    python -m framelearn score-tumours --input LANDING_DIR --output OUT_DIR --model-dir DIR

These start from raw files: a folder per source is imported into typed tables,
and files that have landed since the last call are added to the tables of ratings,
offences or scores in ``OUT_DIR``. ``count-incidents`` prints the latest daily counts.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelearn.plans import cards, catalog, digits, incidents, libsvm, ratings, rental_monitoring, rentals, tumour
from framelearn.plans.common import JobResult
from framelearn.sources.raw_folder import import_folder
from framelearn.streaming.incident_counts import count_folder
from framelearn.streaming.rating_ingest import ingest_folder
from framelearn.streaming.tumour_scoring import score_folder


def _plain(fn: Callable[[SparkSession, str], DataFrame]):
    return lambda spark, input_dir, model_dir=None: JobResult(fn(spark, input_dir))


JOBS: dict[str, Callable[..., JobResult]] = {
    "tumour_typed_load": _plain(tumour.tumour_typed_load),
    "tumour_complete_rows": _plain(tumour.tumour_complete_rows),
    "tumour_class_recode": _plain(tumour.tumour_class_recode),
    "tumour_column_summary": _plain(tumour.tumour_column_summary),
    "tumour_class_balance": _plain(tumour.tumour_class_balance),
    "tumour_feature_histogram": _plain(tumour.tumour_feature_histogram),
    "tumour_stratified_split": _plain(tumour.tumour_stratified_split),
    "tumour_stratified_split_nway": _plain(tumour.tumour_stratified_split_nway),
    "tumour_formula_features": _plain(tumour.tumour_formula_features),
    "tumour_logistic_classification": lambda s, i, model_dir=None: tumour.run_logistic_classification(s, i),
    "tumour_model_train_save": lambda s, i, model_dir=None: tumour.run_model_train_save(
        s, i, model_dir=model_dir and f"{model_dir}/pipeline_model",
        pipeline_dir=model_dir and f"{model_dir}/pipeline_definition"),
    "tumour_batch_scoring": lambda s, i, model_dir=None: tumour.run_batch_scoring(
        s, i, model_dir=model_dir and f"{model_dir}/pipeline_model"),
    "tumour_out_of_fold_scores": lambda s, i, model_dir=None: tumour.run_out_of_fold_scores(
        s, i, pipeline_dir=model_dir and f"{model_dir}/pipeline_definition"),
    "tumour_cv_tuning": lambda s, i, model_dir=None: tumour.run_cv_tuning(
        s, i, model_dir=model_dir and f"{model_dir}/tuned_model"),
    "tumour_tuned_model_report": lambda s, i, model_dir=None: tumour.run_tuned_model_report(
        s, i, model_dir=model_dir and f"{model_dir}/tuned_model"),
    "tumour_svm_classification": lambda s, i, model_dir=None: tumour.run_svm_classification(s, i),
    "tumour_forest_classification": lambda s, i, model_dir=None: tumour.run_forest_classification(s, i),
    "rental_column_summary": _plain(rentals.rental_column_summary),
    "rental_feature_vectors": lambda s, i, model_dir=None: rentals.run_feature_vectors(s, i),
    "rental_category_slots": _plain(rentals.rental_category_slots),
    "rental_one_hot": _plain(rentals.rental_one_hot),
    "rental_quantile_buckets": lambda s, i, model_dir=None: rentals.run_quantile_buckets(s, i),
    "rental_fixed_buckets": _plain(rentals.rental_fixed_buckets),
    "rental_polynomial_features": _plain(rentals.rental_polynomial_features),
    "rental_gap_impute": _plain(rentals.rental_gap_impute),
    "rental_demand_regression": lambda s, i, model_dir=None: rentals.run_demand_regression(s, i),
    "rental_feature_influence": _plain(rental_monitoring.rental_feature_influence),
    "rental_feature_drift": _plain(rental_monitoring.rental_feature_drift),
    "rental_history_features": _plain(rental_monitoring.rental_history_features),
    "rental_monthly_backtest": lambda s, i, model_dir=None: rentals.run_monthly_backtest(s, i),
    "card_mean_impute": _plain(cards.card_mean_impute),
    "card_row_normalize": _plain(cards.card_row_normalize),
    "card_standard_scale": _plain(cards.card_standard_scale),
    "card_min_max_scale": _plain(cards.card_min_max_scale),
    "card_max_abs_scale": _plain(cards.card_max_abs_scale),
    "card_pca": _plain(cards.card_pca),
    "card_kmeans_segmentation": lambda s, i, model_dir=None: cards.run_kmeans_segmentation(s, i),
    "card_choose_k": lambda s, i, model_dir=None: cards.run_choose_k(s, i),
    "card_bisecting_segmentation": lambda s, i, model_dir=None: cards.run_bisecting_segmentation(s, i),
    "card_scaled_segmentation": lambda s, i, model_dir=None: cards.run_scaled_segmentation(s, i),
    "incident_top_categories": _plain(incidents.incident_top_categories),
    "incident_category_index": _plain(incidents.incident_category_index),
    "incident_category_decode": _plain(incidents.incident_category_decode),
    "incident_whitespace_tokens": _plain(incidents.incident_whitespace_tokens),
    "incident_regex_tokens": _plain(incidents.incident_regex_tokens),
    "incident_stopword_filter": _plain(incidents.incident_stopword_filter),
    "incident_unicode_tokens": _plain(incidents.incident_unicode_tokens),
    "incident_category_keywords": _plain(incidents.incident_category_keywords),
    "incident_trigrams": _plain(incidents.incident_trigrams),
    "incident_hashed_tf": _plain(incidents.incident_hashed_tf),
    "incident_tf_idf": _plain(incidents.incident_tf_idf),
    "incident_vocabulary": _plain(incidents.incident_vocabulary),
    "incident_term_counts": _plain(incidents.incident_term_counts),
    "incident_word_vectors": lambda s, i, model_dir=None: incidents.run_word_vectors(s, i),
    "incident_word_synonyms": _plain(incidents.incident_word_synonyms),
    "incident_text_classification": lambda s, i, model_dir=None: incidents.run_text_classification(s, i),
    "incident_topics": lambda s, i, model_dir=None: incidents.run_topics(s, i),
    "incident_csv_roundtrip": lambda s, i, model_dir=None: incidents.run_csv_roundtrip(
        s, i, folder=model_dir and f"{model_dir}/csv"),
    "libsvm_load": _plain(libsvm.libsvm_load),
    "libsvm_dense_vectors": _plain(libsvm.libsvm_dense_vectors),
    "libsvm_slot_slice": _plain(libsvm.libsvm_slot_slice),
    "libsvm_categorical_slots": _plain(libsvm.libsvm_categorical_slots),
    "rating_files_load": lambda s, i, model_dir=None: ratings.run_files_load(s, i),
    "rating_rejected_lines": _plain(ratings.rating_rejected_lines),
    "rating_distinct_users": _plain(ratings.rating_distinct_users),
    "rating_latest_upsert": lambda s, i, model_dir=None: ratings.run_latest_upsert(
        s, i, table_dir=model_dir and f"{model_dir}/latest"),
    "rating_similar_movies": _plain(ratings.rating_similar_movies),
    "rating_als_evaluation": lambda s, i, model_dir=None: ratings.run_als_evaluation(
        s, i, model_dir=model_dir and f"{model_dir}/als"),
    "rating_recommend_all_users": lambda s, i, model_dir=None: JobResult(
        ratings.rating_recommend_all_users(s, i, model_dir and f"{model_dir}/als")),
    "rating_recommend_all_movies": lambda s, i, model_dir=None: JobResult(
        ratings.rating_recommend_all_movies(s, i, model_dir and f"{model_dir}/als")),
    "rating_recommend_user_subset": lambda s, i, model_dir=None: JobResult(
        ratings.rating_recommend_user_subset(s, i, model_dir and f"{model_dir}/als")),
    "rating_recommend_movie_subset": lambda s, i, model_dir=None: JobResult(
        ratings.rating_recommend_movie_subset(s, i, model_dir and f"{model_dir}/als")),
    "rating_recommend_unseen": lambda s, i, model_dir=None: JobResult(
        ratings.rating_recommend_unseen(s, i, model_dir and f"{model_dir}/als")),
    "rating_recommendation_quality": _plain(ratings.rating_recommendation_quality),
    "idx_file_audit": _plain(digits.idx_file_audit),
    "idx_image_load": lambda s, i, model_dir=None: digits.run_image_load(s, i),
    "idx_label_load": lambda s, i, model_dir=None: digits.run_label_load(s, i),
    "idx_digit_examples": lambda s, i, model_dir=None: digits.run_digit_examples(s, i),
    "idx_image_size_filter": lambda s, i, model_dir=None: digits.run_image_size_filter(s, i),
    "digit_mlp_classification": lambda s, i, model_dir=None: digits.run_mlp_classification(s, i),
    "table_shapes": _plain(catalog.table_shapes),
}


def _import(spark: SparkSession, raw_dir: str, output_dir: str, model_dir: str | None) -> None:
    import_folder(spark, raw_dir, output_dir).write.parquet(f"{output_dir}/import_report")


FOLDER_JOBS: dict[str, Callable[[SparkSession, str, str, str | None], None]] = {
    "import": _import,
    "ingest-ratings": lambda s, i, o, model_dir: ingest_folder(s, i, o),
    "count-incidents": lambda s, i, o, model_dir: count_folder(s, i, o).orderBy(F.desc("day"), "category").show(50, truncate=False),
    "score-tumours": score_folder,
}


def write_result(result: JobResult, out: str) -> None:
    result.table.write.parquet(f"{out}/table")
    values = {}
    for name, value in result.reports.items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{out}/{name}")
        elif hasattr(value, "write") or hasattr(value, "getVectors"):
            continue
        else:
            values[name] = value
    if values:
        spark = result.table.sparkSession
        text = json.dumps(values, default=str, sort_keys=True)
        spark.createDataFrame([(text,)], "report string").coalesce(1) \
            .write.text(f"{out}/reports_json")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m framelearn")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--output", required=True, help="folder for the job's outputs")
    run.add_argument("--model-dir", default=None, help="folder for saved models")
    for name in FOLDER_JOBS:
        job = sub.add_parser(name)
        job.add_argument("--input", required=True, help="folder of raw files")
        job.add_argument("--output", required=True, help="folder of the tables")
        job.add_argument("--model-dir", required=name == "score-tumours", default=None, help="folder of saved models")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"framelearn-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command in FOLDER_JOBS:
        FOLDER_JOBS[args.command](spark, args.input.rstrip("/"), args.output.rstrip("/"), args.model_dir)
        return 0
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{args.output.rstrip('/')}/_work")
    result = JOBS[args.job](spark, args.input, model_dir=args.model_dir)
    write_result(result, f"{args.output.rstrip('/')}/{args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
